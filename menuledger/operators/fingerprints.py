"""Hash-based change detection for venue data, without storing a copy of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.operators.frames import SITE_KEY, aggregate, with_columns, union_all

# Exact sum of the row hashes. Summing wide decimals is slow, so split each hash into three bit ranges summed as bigints.
_HASH_SUM = (
    f"CAST(sum(row_hash >> 44) AS decimal(19)) * {2**44}BD"
    f" + CAST(sum((row_hash >> 22) & {2**22 - 1}) AS decimal(19)) * {2**22}BD"
    f" + sum(row_hash & {2**22 - 1})"
)
# Aggregate expression over ``row_hash``. It is additive: partial fingerprints sum to that of the full dataset.
FINGERPRINT = f"CAST({_HASH_SUM} AS decimal(38))"


def drop_row_ids(raw_df: DataFrame) -> DataFrame:
    """Drop a raw table's first column (the row ID), since generated CSV record IDs change when files are added."""
    return raw_df.drop(raw_df.columns[0])


def _row_hash_expr(rows: DataFrame) -> str:
    """Build a SQL expression that hashes every column along with its null flag.

    Spark's hash skips nulls, so without the flags a value moving to an adjacent null column would not change the hash.
    """
    hash_args = ", ".join(
        f"{col_name} IS NULL, {col_name}" for col_name in rows.columns
    )
    return f"xxhash64({hash_args})"


def _select_row_hashes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("site_id", f"{_row_hash_expr(rows)} AS row_hash")


def with_row_hash(raw_df: DataFrame) -> DataFrame:
    """Add a ``row_hash`` of all columns except the row ID, so that any aggregation can compute a :data:`FINGERPRINT`."""
    return with_columns(raw_df, row_hash=_row_hash_expr(drop_row_ids(raw_df)))


def compute_venue_fingerprints(*dfs: DataFrame) -> DataFrame:
    """Compute each venue's ``row_count`` and a ``fingerprint`` that changes on any row insert, update or delete.

    The fingerprint is a sum, so it is independent of row order and file layout, and input rows are not shuffled.
    """
    hashes_df = union_all(map(_select_row_hashes, dfs))
    return aggregate(hashes_df, SITE_KEY, row_count="count(1)", fingerprint=FINGERPRINT)
