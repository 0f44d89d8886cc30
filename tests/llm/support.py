"""Small test corpora and shared helpers. All texts defined here are synthetic."""

from __future__ import annotations

import functools
import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from menuledger.llm.tokens import get_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "doc_key row possible filter_hash filter_word digest locator holder kept keep_id words seed at lines line site"
    " spans score notices size rank start length ids n_shingles set_no salt row_count has_digit _metadata"
    " part block shard tokens phrase weight a n pairs"
).split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def random_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{position}x{tag}"
    return " ".join(words)


VERY_LONG_TEXT = "\n".join(random_text(line, 12) for line in range(30_000))
# Covers nulls in each column, empty and very long texts, a duplicate row and an id shared by two texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "b"),
    (3, " \n\t ", "en", None),
    (None, "A row without an id of its own.", "en", "c"),
    (4, "Twice the very same row, déjà vu 😀.", "fr", "d"),
    (4, "Twice the very same row, déjà vu 😀.", "fr", "d"),
    (5, "One of two texts under one id.", "en", "e"),
    (5, "The other\x00text under that id.", "en", "e"),
    (-6, VERY_LONG_TEXT, "en", "f"),
]


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by a language and a source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def read_sample_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the reference token ids from encoding the full text directly with the tokenizer."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))


def query_duckdb_tuples(folder: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return sort_rows(connection.sql(sql).fetchall())
