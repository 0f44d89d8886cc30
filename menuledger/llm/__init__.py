"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless an operator says otherwise:

* null text is treated as an empty string, and text is never truncated;
* invalid UTF-8 bytes are decoded as U+FFFD wherever text is split into lines, words or tokens;
* a null ``doc_id`` is preserved and sorts first;
* ids need not be unique: each input row is evaluated on its own text and produces its own output row;
* other columns are ignored regardless of their names, and filtering operators pass them through unchanged;
* empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
