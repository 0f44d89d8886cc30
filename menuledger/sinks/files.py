"""Write results as Parquet, CSV, JSON or text, and read them back. Existing output is never overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DecimalType, StructType

from menuledger.operators.skew import is_broadcastable

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Standard CSV options that preserve surrounding whitespace, quotes and embedded newlines on a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": _TIME_FORMAT,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False, "timestampNTZFormat": _TIME_FORMAT},
    "text": {},
}
# Use a null sentinel that is never written, so an empty field reads as null and a quoted one as an empty string.
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"},
}


def build_writer(frame: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer for the format. CSV and JSON cast high-scale decimals to double (7.5, not 7.50000000)."""
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {', '.join(_WRITE_OPTIONS)}"
        )
    if file_format != "parquet":
        high_scale_cols = [
            c.name
            for c in frame.schema
            if isinstance(c.dataType, DecimalType) and c.dataType.scale > 2
        ]
        frame = frame.withColumns(
            {name: frame[name].cast("double") for name in high_scale_cols}
        )
    return frame.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def write_table(frame: DataFrame, location: str, file_format: str) -> None:
    """Write all venues' rows as a single unpartitioned table."""
    build_writer(frame, file_format).save(location)


def write_per_venue(
    frame: DataFrame,
    location: str,
    file_format: str,
    order: Sequence[str] = (),
    columns: Sequence[str] = (),
) -> None:
    """Write rows partitioned by venue (``site_id=<id>``), optionally selecting only ``columns``.

    If ``order`` is given, all but small tables are range-partitioned: a large venue is written by multiple tasks,
    and its file names follow the sort order. Omit it when each venue has few rows.
    """
    spark = frame.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_broadcastable(frame):
        repartitioned_df = frame.repartition(
            min(num_partitions, spark.sparkContext.defaultParallelism), "site_id"
        )
    else:
        repartitioned_df = (
            frame.repartitionByRange(num_partitions, "site_id", *order)
            if order
            else frame.repartition(num_partitions, "site_id")
        )
    sorted_df = repartitioned_df.sortWithinPartitions("site_id", *order)
    sorted_df = sorted_df.selectExpr("site_id", *columns) if columns else sorted_df
    build_writer(sorted_df, file_format).partitionBy("site_id").save(location)


def write_for_venues(
    frame: DataFrame, location: str, file_format: str, folder_per_venue: bool
) -> None:
    """Write venue results, partitioned by ``site_id`` if ``folder_per_venue`` is set and unpartitioned otherwise."""
    (write_per_venue if folder_per_venue else write_table)(frame, location, file_format)


def read_output(
    spark: SparkSession,
    locations: str | list[str],
    schema: str | StructType,
    file_format: str,
) -> DataFrame:
    """Read output written by this module, failing fast on records that do not match the schema."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format], mode="FAILFAST")
    )
    return reader.load(locations)
