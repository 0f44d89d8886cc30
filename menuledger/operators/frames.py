"""DataFrame helpers shared by all operators."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from menuledger.functions.sql import case_when, label_array

SITE_KEY = ["site_id"]
ITEM_KEY = ["site_id", "item_name"]

# Rule name -> its ``when`` condition (omitted if it always applies) and its output column expressions.
Rules = Mapping[str, Mapping[str, str]]


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions.

    Outside window functions, an expression may reference a new column defined earlier in the same call.
    """
    if exprs.keys().isdisjoint(df.columns):
        return df.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in exprs.items()]
        )
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def with_columns_no_pushdown(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Like :func:`with_columns`, but block predicate pushdown. Use for expensive expressions that are filtered on.

    Spark pushes a filter below a projection by copying the expression into it, which would parse every row
    twice. It does not do so through a generator, so the results are passed through a single-row ``inline``.
    """
    col_list = ", ".join(exprs)
    return with_columns(df, **exprs).selectExpr(
        f"* EXCEPT ({col_list})", f"inline(array(struct({col_list})))"
    )


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, so that multiple branches of a query can reuse one shuffle.

    Spark reuses a shuffle only if the subplans are identical, but predicate pushdown and column pruning make them
    differ per branch. A single-row ``inline`` blocks both, so the work up to the last shuffle in ``df`` runs once.
    """
    return df.selectExpr("inline(array(struct(*)))")


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregate expressions."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )


def apply_rules(df: DataFrame, rules: Rules, rule_name_col: str) -> DataFrame:
    """Evaluate all rules in a single pass and return one row per input row and matching rule.

    Adds ``rule_no`` (the rule's zero-based index), the rule's name in ``rule_name_col``, and the rule's output columns.
    """
    matches_expr = label_array(
        {rule_name: rule.get("when", "TRUE") for rule_name, rule in rules.items()}
    )
    matched_df = df.selectExpr(
        "*", f"posexplode({matches_expr}) AS (rule_no, {rule_name_col})"
    ).filter(f"{rule_name_col} IS NOT NULL")
    output_cols = dict.fromkeys(
        column for rule in rules.values() for column in rule if column != "when"
    )
    output_exprs = {
        column: case_when(
            (f"rule_no = {index}", rule[column])
            for index, rule in enumerate(rules.values())
            if column in rule
        )
        for column in output_cols
    }
    return with_columns(matched_df, **output_exprs)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str = "ordinal"
) -> DataFrame:
    """Add a 1-based row number partitioned by ``keys``. ``order_by`` must break all ties."""
    return with_columns(
        df,
        **{
            output_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        },
    )


def top_k(df: DataFrame, keys: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per key with their ``ordinal``. Spark limits each partition before the shuffle."""
    return with_row_number(df, keys, order_by).filter(f"ordinal <= {k}")


def join_site_metrics(
    sites_df: DataFrame, *metric_dfs: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Left join DataFrames with one row per venue to ``sites_df``, filling nulls in the ``zero`` columns with 0."""
    joined_df = functools.reduce(
        lambda left, right: left.join(right, SITE_KEY, "left"), metric_dfs, sites_df
    )
    return with_columns(joined_df, **{name: f"coalesce({name}, 0)" for name in zero})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_non_null(dfs: Iterable[DataFrame | None]) -> DataFrame | None:
    """Apply :func:`union_all` to the inputs that are not None. Return None if there are no such inputs."""
    non_null_dfs = [df for df in dfs if df is not None]
    return union_all(non_null_dfs) if non_null_dfs else None


def format_report(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals to doubles for reporting."""
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.selectExpr(
        *[
            f"CAST({name} AS double) AS {name}" if name in decimal_cols else name
            for name in columns or df.columns
        ]
    )
