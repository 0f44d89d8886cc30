"""Skew-safe joins and rankings that stay distributed when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.sql import literal
from menuledger.operators.frames import aggregate, with_columns
from menuledger.workspace import store

# A key with more rows than this is split across several tasks.
ROWS_PER_SALT_BUCKET = 250_000
MAX_SALT_BUCKETS = 50_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    row_counts: DataFrame,
    rows_per_slice: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both sides, splitting hot keys into buckets and replicating their lookup row to each.

    The salt comes from the input partition ID rather than a row hash. This also distributes duplicate rows, and
    a task retried after executor loss assigns each row to the same bucket.
    """
    hot_keys = F.broadcast(
        row_counts.filter(f"row_count > {rows_per_slice}")
        .orderBy(F.desc("row_count"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"CAST(least(ceil(row_count / {rows_per_slice}), {MAX_SALT_BUCKETS}) AS int) AS slices",
        )
    )
    salted_df = with_columns(
        df.join(hot_keys, keys, "left"),
        salt="pmod(spark_partition_id(), coalesce(slices, 1))",
    )
    replicated_df = with_columns(
        lookup_df.join(hot_keys, keys, "left"),
        salt="explode(sequence(0, coalesce(slices, 1) - 1))",
    )
    return salted_df.drop("slices"), replicated_df.drop("slices")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_counts: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left, inner or semi join ``df`` to a ``lookup_df`` with one row per key, handling key skew.

    The lookup table is broadcast if it is small enough; otherwise the hot keys are salted. Pass precomputed
    ``row_counts`` (the join keys and a ``row_count``) to skip the scan that detects hot keys.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df):
        joined = df.join(F.broadcast(lookup_df), keys, how)
    else:
        counts = (
            aggregate(df, keys, row_count="count(1)")
            if row_counts is None
            else row_counts
        )
        salted_df, salted_lookup_df = _salt_hot_keys(
            df, lookup_df, keys, counts, rows_per_slice
        )
        joined = salted_df.join(salted_lookup_df, [*keys, "salt"], how)
    return joined.select(
        *[
            name
            for name in dict.fromkeys([*df.columns, *joined.columns])
            if name != "salt"
        ]
    )


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup_df`` if that needs no shuffle; otherwise return it unchanged."""
    return (
        skew_safe_join(df, lookup_df, keys, "left_semi")
        if is_broadcastable(lookup_df)
        else df
    )


def _preceding_weight(keys: Sequence[str], order_by: Sequence[str], weight: str) -> str:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return f"sum({weight}) OVER ({window}) - sum({weight}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Add each row's position within its group without shuffling the whole group to one task.

    ``weight_before`` is the total weight of the group's rows that sort strictly before this one, and
    ``group_weight`` is the total weight of the group. Keys must not be null.

    Unless the DataFrame is small, it is range-partitioned on the sort order. The running total within each range
    is offset by the total of the group's earlier ranges. There is at most one range per shuffle partition.
    """
    partition_by = ", ".join(keys)
    range_keys = [*keys, "range_no"]
    if is_broadcastable(df):
        group_weight = f"sum({weight}) OVER (PARTITION BY {partition_by})"
        return with_columns(
            df,
            group_weight=group_weight,
            weight_before=_preceding_weight(keys, order_by, weight),
        )
    partitioned_df = df.repartitionByRange(*keys, *map(F.expr, order_by))
    ranges = store(
        with_columns(partitioned_df, range_no="spark_partition_id()"), "ranges"
    )
    offsets = aggregate(ranges, range_keys, range_weight=f"sum({weight})").selectExpr(
        *range_keys,
        f"sum(range_weight) OVER (PARTITION BY {partition_by} ORDER BY range_no) - range_weight AS range_offset",
        f"sum(range_weight) OVER (PARTITION BY {partition_by}) AS group_weight",
    )
    weight_before = f"range_offset + {_preceding_weight(range_keys, order_by, weight)}"
    return with_columns(
        ranges.join(offsets, range_keys), weight_before=weight_before
    ).drop("range_no", "range_offset")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number to groups of any size. ``order_by`` expressions sort ascending and must break all ties."""
    return with_group_position(df, keys, order_by).selectExpr(
        *df.columns, f"CAST(weight_before + 1 AS int) AS {output_col}"
    )


def value_at_position(value: str, position: str) -> str:
    """Build an aggregate over :func:`with_group_position` rows for the value at a 0-based position in the group."""
    return f"max(IF(weight_before <= {position}, {value}, NULL))"


def exact_median(value: str) -> str:
    """Build an exact median aggregate over :func:`with_group_position` rows. Even counts average the middle two."""
    return f"({value_at_position(value, '(group_weight - 1) DIV 2')} + {value_at_position(value, 'group_weight DIV 2')}) / 2"


def distinct_value_positions(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return each group's distinct values with their ``weight`` and position, aggregating duplicates before the shuffle."""
    histogram = aggregate(df, [*keys, value], weight=f"sum({weight})")
    return with_group_position(histogram, keys, [value], "weight")


def exact_quantiles(value: str, quantiles: Mapping[str, float]) -> dict[str, str]:
    """Build a nearest-rank aggregate over :func:`with_group_position` rows for each named quantile."""
    return {
        name: value_at_position(value, f"ceil({literal(q)} * group_weight) - 1")
        for name, q in quantiles.items()
    }
