"""List the files in a directory as a DataFrame and check whether each has been ingested.

The ``file`` column is always a URI in the format of ``_metadata.file_path``. As in Spark, names that start with a dot
or an underscore are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from menuledger import storage
from menuledger.functions.sql import first_matching_label
from menuledger.operators.frames import with_columns
from menuledger.workspace import session_settings, create_temp_dir

FILES_PER_BATCH = 100_000
LISTING_TASKS_PER_CORE = 2
# Estimated cost of opening a file when packing files into partitions: 2,048 tiny files fill a 128 MB partition.
OPEN_COST_BYTES = 64 << 10

# By default Spark silently skips files modified over a week before the newest one, which would drop backfills.
_MAX_FILE_AGE = "365000d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_COLUMN = "_metadata.file_path AS file"
_SOURCE_LOG_SCHEMA = "path string, timestamp bigint, batchId bigint"


def decode_uri(uri: str) -> str:
    """Return a SQL expression that percent-decodes all or part of a URI. Unlike form decoding, it preserves ``+``."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


def extensions_glob(extensions: Iterable[str]) -> str:
    """Build a case-insensitive glob that matches file names with any of the given extensions."""
    return (
        "*{"
        + re.sub(
            "[a-z]",
            lambda match: f"[{match[0]}{match[0].upper()}]",
            ",".join(extensions),
        )
        + "}"
    )


def location_as_glob(spark: SparkSession, location: str) -> str:
    """Build a glob that matches only the location, because a file stream treats a plain path as a directory."""
    parent, _, name = storage.qualify_path(spark, location).rpartition("/")
    return parent + "/{" + name.replace(",", r"\,") + "}"


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that scales listing and read tasks with cores and bytes instead of file count.

    By default, Spark runs one listing task per path, up to 10,000, and reads at most 32 files per task.
    """
    listing_parallelism = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    }
    return session_settings(spark, settings)


def exclude_files(scan_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Prune each ``file`` in ``excluded_df``, up to ``FILES_PER_BATCH``, from a plain file scan so it is never opened.

    Spark only prunes files with filters it can evaluate at planning time, so the path hashes are inlined as literals.
    """
    hashes = [
        str(row[0])
        for row in excluded_df.orderBy("file")
        .selectExpr("xxhash64(file)")
        .take(FILES_PER_BATCH)
    ]
    return (
        scan_df.filter(f"xxhash64(_metadata.file_path) NOT IN ({', '.join(hashes)})")
        if hashes
        else scan_df
    )


def file_stream_reader(
    spark: SparkSession, schema: str | StructType, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests every file exactly once, regardless of its modification time."""
    return spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )


def read_source_log(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each ``file`` in a stream's source log, including empty ones, with its ``modified`` time and ``batch``."""
    log_path = f"{checkpoint}/sources/0"
    reader = spark.read.schema(_SOURCE_LOG_SCHEMA)
    entries_df = (
        reader.json(log_path)
        if storage.exists(spark, log_path)
        else spark.createDataFrame([], _SOURCE_LOG_SCHEMA)
    )
    file_expr = "regexp_replace(path, '^([^/]+:)///', '$1/') AS file"
    # Deduplicate, because every tenth log file is a compaction that repeats the earlier entries.
    return (
        entries_df.dropna()
        .selectExpr(
            file_expr, "timestamp_millis(timestamp) AS modified", "batchId AS batch"
        )
        .distinct()
    )


class FileListing:
    """A snapshot of the files at or below a location whose names match a glob pattern.

    ``count`` includes empty files. ``filled`` is a scan of the non-empty files, which opens them only if ``content``
    is selected.
    """

    def __init__(self, spark: SparkSession, location: str, pattern: str = "*") -> None:
        self._spark = spark
        self._location = location
        self._options = {
            "pathGlobFilter": pattern,
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
        }
        self.filled = spark.read.load(location, "binaryFile", **self._options)
        self.count = storage.count_files(self.filled)

    @cached_property
    def empty(self) -> DataFrame | None:
        """Each empty ``file`` with its ``modified`` time, or None if there are none.

        Scans return no rows for empty files, but a stream records them in its source log, which executors can read.
        """
        if not storage.has_empty_files(self.filled):
            return None
        checkpoint = create_temp_dir(self._spark, "listing")
        reader = file_stream_reader(self._spark, _BINARY_FILE_SCHEMA, FILES_PER_BATCH)
        empty_stream_df = reader.load(
            location_as_glob(self._spark, self._location), "binaryFile", **self._options
        ).filter("FALSE")
        writer = empty_stream_df.writeStream.format("noop").trigger(availableNow=True)
        writer.start(checkpointLocation=checkpoint).awaitTermination()
        # List again, so that a file that arrived since the first listing is not mistaken for an empty one.
        non_empty_df = self._spark.read.load(
            self._location, "binaryFile", **self._options
        ).selectExpr(_FILE_COLUMN)
        return (
            read_source_log(self._spark, checkpoint)
            .join(non_empty_df, "file", "left_anti")
            .drop("batch")
        )

    def files(self, with_content: bool = False) -> DataFrame:
        """Return every ``file`` with its ``modified`` time, ``file_size`` and, optionally, ``file_bytes``."""
        files_df = self.filled.selectExpr(
            _FILE_COLUMN, "modificationTime", "length", "content"
        )
        if self.empty is not None:
            files_df = files_df.union(
                self.empty.selectExpr("file", "modified", "0L", "X''")
            )
        renamed_df = files_df.toDF("file", "modified", "file_size", "file_bytes")
        return renamed_df if with_content else renamed_df.drop("file_bytes")


def with_file_problems(
    delivered_df: DataFrame, ingested_df: DataFrame, version_col: str
) -> DataFrame:
    """Add a ``problem`` column: 'unread' if a file was never ingested, or 'changed' if its ``version_col`` differs."""
    joined_df = delivered_df.join(
        ingested_df.selectExpr("file", f"{version_col} AS mark_when_taken"),
        "file",
        "left",
    )
    problem_conditions = {
        "unread": "mark_when_taken IS NULL",
        "changed": f"mark_when_taken <> {version_col}",
    }
    return with_columns(
        joined_df, problem=first_matching_label(problem_conditions)
    ).drop("mark_when_taken")
