"""A bounded-size Bloom filter, built and probed in SQL, that pre-filters join input before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.operators.frames import aggregate, with_columns

# Maximum number of 64-bit words in the filter. Bounds the broadcast size regardless of the number of keys.
FILTER_WORDS = 1 << 21
# At this load factor, the false positive rate is about 0.5%.
KEYS_PER_WORD = 4
FILE_SLOTS = 1 << 16
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, CAST(shiftright(filter_hash, {shift}) & 63 AS int))"
    for shift in (0, 6, 12, 18)
)


def _probe_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str, n_keys: int | None = None
) -> DataFrame:
    n_words = (
        FILTER_WORDS
        if n_keys is None
        else min(n_keys // KEYS_PER_WORD + 1, FILTER_WORDS)
    )
    hash_columns = {
        "filter_hash": f"xxhash64({key})",
        "filter_word": f"shiftrightunsigned(filter_hash, 24) % {n_words}",
    }
    filter_df = aggregate(
        with_columns(keys_df.select(key), **hash_columns),
        ["filter_word"],
        filter_bits=f"bit_or({_BIT_MASK_EXPR})",
    )
    joined_df = with_columns(df, **hash_columns).join(
        F.broadcast(filter_df), "filter_word", how
    )
    return with_columns(
        joined_df, possible=f"({_BIT_MASK_EXPR}) & ~coalesce(filter_bits, 0L) = 0"
    )


def filter_possible_matches(
    df: DataFrame, keys_df: DataFrame, key: str, n_keys: int | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    If ``n_keys`` is given, the filter is sized for that many keys.
    """
    return (
        _probe_filter(df, keys_df, key, "inner", n_keys)
        .filter("possible")
        .select(*df.columns)
    )


def split_by_possible_match(
    df: DataFrame, keys_df: DataFrame, key: str
) -> list[DataFrame]:
    """Split ``df`` into definite non-matches and possible matches against ``keys_df``."""
    probed_df = _probe_filter(df, keys_df, key, "left")
    return [
        probed_df.filter(condition).select(*df.columns)
        for condition in ("NOT possible", "possible")
    ]


def flagged(df: DataFrame, keys_df: DataFrame, key: str, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` that is false for rows whose ``key`` is definitely not in ``keys_df``."""
    return _probe_filter(df, keys_df, key, "left").select(
        *df.columns, F.col("possible").alias(flag_column)
    )


def anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is not in ``excluded_df``, shuffling only the possible matches."""
    unmatched_df, candidates_df = split_by_possible_match(df, excluded_df, key)
    return unmatched_df.unionByName(candidates_df.join(excluded_df, key, "left_anti"))


def left_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, shuffling only the possible matches. The query plan is the same at any input size."""
    unmatched_df, candidates_df = split_by_possible_match(left_df, right_df, key)
    return unmatched_df.unionByName(
        candidates_df.join(right_df.hint("merge"), key, "left"),
        allowMissingColumns=True,
    )


def prune_files(scan_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Prune a plain file scan to the paths in column ``file`` of ``files_df``, plus a few false positives.

    Pruned files are never opened. Spark only skips files on predicates it can evaluate at planning time, so the filter
    is a fixed-size literal.
    """
    slot_expr = f"pmod(xxhash64(file), {FILE_SLOTS})"
    bits_df = files_df.selectExpr(
        f"{slot_expr} DIV 64 AS word", f"shiftleft(1L, int({slot_expr} % 64)) AS bit"
    )
    words = dict(aggregate(bits_df, ["word"], bits="bit_or(bit)").collect())
    bitmap = F.expr(
        f"array({', '.join(f'{words.get(i, 0)}L' for i in range(FILE_SLOTS // 64))})"
    )
    file_slot = F.pmod(
        F.xxhash64(scan_df.metadataColumn("_metadata")["file_path"]), FILE_SLOTS
    ).cast("int")
    return scan_df.filter(
        F.getbit(bitmap[F.shiftright(file_slot, 6)], file_slot % 64) == 1
    )
