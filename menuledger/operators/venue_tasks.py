"""Grouped-map execution of numeric functions on each venue's aggregates, for searches that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from menuledger.operators.frames import SITE_KEY
from menuledger.workspace import ship_library


def apply_per_venue(
    aggregated_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each venue's rows. The input must have a few rows per dish or day, never one per order line.

    The partition count is explicit because Spark would otherwise coalesce small partitions regardless of compute cost.
    """
    spark = aggregated_df.sparkSession
    ship_library(spark)
    partitioned_df = aggregated_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *SITE_KEY
    )
    return partitioned_df.groupBy(*SITE_KEY).applyInArrow(
        lambda table: func(table), schema
    )
