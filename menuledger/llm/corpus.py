"""Helpers for reading a corpus and deriving document keys."""

from __future__ import annotations

import string
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from menuledger.sources.tables import table_location
from menuledger.workspace import session_settings

DOC_ID = "CAST(doc_id AS bigint)"
TEXT = "coalesce(CAST(text AS string), '')"
# Join key that distinguishes rows with duplicate or null ids. Unlike plain columns, struct fields compare null-safely.
DOC_KEY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64({TEXT}))"
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A scan buffers a batch's texts in one array, which takes tens of megabytes per task at the default 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a data folder."""
    return spark.read.parquet(table_location(folder, name))


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and any extra SQL expressions."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text", *extra_exprs)


def select_keyed_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Like :func:`select_texts`, but with a ``doc_key`` for joining results back to their source rows."""
    return docs.selectExpr(f"{DOC_KEY} AS doc_key", f"{TEXT} AS text", *extra_exprs)


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only A-Z, with a fast path for pure ASCII text."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translated})"


def low_footprint_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable small scan and Arrow batches, zstd compression and shuffle file cleanup after writes."""
    return session_settings(spark, _LOW_FOOTPRINT_SETTINGS)
