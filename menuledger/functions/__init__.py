"""Column-level expression builders.

Expressions are Spark SQL strings. This makes a literal such as ``0.15`` an exact decimal, lets rule tables be
module constants, and keeps evaluation inside Spark's generated code. Wrap an expression in
``pyspark.sql.functions.expr`` to use it as a column.
"""
