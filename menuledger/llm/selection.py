"""Remove a small set of documents from a corpus without shuffling the text of the remaining ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.llm.corpus import DOC_KEY
from menuledger.operators.bloom import anti_join, filter_possible_matches
from menuledger.operators.frames import aggregate
from menuledger.workspace import store


def _pack_rows_with_key(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_key`` and a ``row`` struct of all input columns, so they cannot collide with temporary columns."""
    return docs_df.selectExpr(f"{DOC_KEY} AS doc_key", "struct(*) AS row")


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_key`` is not in ``excluded_df``, preserving all columns."""
    return anti_join(_pack_rows_with_key(docs_df), excluded_df, "doc_key").select(
        "row.*"
    )


def drop_duplicate_documents(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Drop the documents that ``flags_df`` (``doc_key``, ``kept``; one row per ``docs_df`` row) marks as not kept.

    Rows with the same id and text are deduplicated to one, using a hash of the other columns as the tiebreaker.
    """
    key_stats_df = aggregate(
        flags_df, ["doc_key"], kept="bool_or(kept)", row_count="count(1)"
    )
    affected_keys_df = store(key_stats_df.filter("NOT kept OR row_count > 1"), "copies")
    tied_keys_df = affected_keys_df.filter("kept")
    if tied_keys_df.isEmpty():
        return exclude_documents(docs_df, affected_keys_df)
    tied_rows_df = filter_possible_matches(
        _pack_rows_with_key(docs_df), tied_keys_df, "doc_key"
    ).join(tied_keys_df, "doc_key", "left_semi")
    deduplicated_df = aggregate(
        tied_rows_df, ["doc_key"], row="min_by(row, xxhash64(to_json(row)))"
    )
    return exclude_documents(docs_df, affected_keys_df).union(
        deduplicated_df.select("row.*")
    )
