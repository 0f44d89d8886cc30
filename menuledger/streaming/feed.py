"""Run a streaming job over the POS feed, a directory that receives ``order_lines`` Parquet files.

A stream reads each file exactly once regardless of age, applies the job's row-level transformations and stages each
batch in the job's inbox. The job then processes the batches sequentially. Each batch is persisted before any table is
updated, so an interrupted job resumes with identical rows even if the source files have been moved or rewritten.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from time import sleep
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.functions.sql import first_matching_label, literal, literals
from menuledger.operators.bloom import prune_files
from menuledger.operators.frames import with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.sinks.runs import publish_run
from menuledger.sinks.stored_table import Batch
from menuledger.sources import discovery
from menuledger.sources.errors import InputError, parse_unreadable_file_path
from menuledger.sources.schemas import SCHEMAS
from menuledger.streaming.set_aside import FileQuarantine
from menuledger.workspace import store, stored, create_temp_dir

FEED_EXTENSION = ".parquet"
REPLAY_BATCHES = 3
MIN_LINES_PER_FILE = 25_000
_FEED_GLOB = discovery.extensions_glob([FEED_EXTENSION])
_LANDED_AT_COLUMN = "landed_at"
_FILE_PATH_COLUMN = "_metadata.file_path"
_log = logging.getLogger(__name__)


class FeedJob(Protocol):
    """A job updated incrementally from the feed. Its tables, inbox and checkpoint are stored under ``folder``."""

    folder: str

    def prepare(self, order_lines: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream, such as parsing and dropping unused columns."""

    def process(self, lines: DataFrame, batch: Batch) -> None:
        """Process one batch of prepared lines. The last batch may be redelivered after a restart."""


@dataclass(frozen=True)
class Feed:
    """One ``job``'s consumer of the feed at ``location``. Tolerates up to ``max_damaged`` corrupt files."""

    spark: SparkSession
    location: str
    job: FeedJob
    files_per_batch: int = discovery.FILES_PER_BATCH
    max_damaged: int = 0

    def __post_init__(self) -> None:
        if self.max_damaged < 0:
            raise ValueError(
                "The number of damaged files to go on past cannot be negative"
            )

    def catch_up(self) -> None:
        """Process all files that the job has not yet consumed. Safe to retry after an interruption.

        A corrupt file is quarantined in full, retried on every call, and processed once after it is replaced. More
        than ``max_damaged`` corrupt files fail the job, naming the files, until they are replaced, emptied or removed.
        """
        if not storage.exists(self.spark, self.location):
            raise InputError(f"There is no feed at {self.location}")
        inbox_df = self._land_sound_files()
        self._land_replaced_files()
        recovered_batches = self._aside.batches()
        for landed_at in sorted(
            (self._numbers("inbox") | recovered_batches) - self._numbers("taken")
        ):
            batch_df = inbox_df.filter(f"{_LANDED_AT_COLUMN} = {landed_at}").drop(
                _LANDED_AT_COLUMN
            )
            if landed_at in recovered_batches:
                batch_df = self.spark.read.schema(batch_df.schema).parquet(
                    self._aside.batch_folder(landed_at)
                )
            self.job.process(batch_df, Batch("feed", landed_at))
            storage.write_bytes(self.spark, self._own(f"taken/{landed_at}"), b"")
        batch_count = max(self._numbers("checkpoint/commits"), default=-1) + 1
        if batch_count not in self._numbers("caught_up"):
            storage.write_bytes(self.spark, self._own(f"caught_up/{batch_count}"), b"")

    def reconcile(self) -> DataFrame:
        """Return each feed ``file`` that may not be fully loaded into the job's tables, with its ``problem``.

        Files marked 'not_parquet' (by extension), 'empty', 'changed' (since they were read) or 'in_subfolder' must be
        redelivered under a new name to be read. An 'unread' file is picked up by the next catch-up, and a 'damaged'
        file is picked up once a readable file replaces it.
        """
        batch_count, last_processed_batch = (
            max(self._numbers(folder), default=0) for folder in ("caught_up", "taken")
        )
        streamed_df = (
            discovery.read_source_log(self.spark, self._own("checkpoint"))
            .filter(f"batch < {batch_count}")
            .drop("batch")
        )
        quarantined_df = self._aside.files(last_processed_batch)
        files_df = discovery.FileListing(self.spark, self.location).files()
        consumed_df = streamed_df.join(quarantined_df, "file", "left_anti").unionByName(
            quarantined_df
        )
        flagged_df = files_df.join(
            quarantined_df.selectExpr("file", "modified IS NULL AS waiting"),
            "file",
            "left",
        )
        file_status_df = discovery.with_file_problems(
            flagged_df, consumed_df, "modified"
        )
        relative_path_expr = f"substr({discovery.decode_uri('file')}, {len(storage.qualify_path(self.spark, self.location)) + 1})"
        problem_conditions = {
            "not_parquet": f"NOT endswith(lower(file), '{FEED_EXTENSION}')",
            "empty": "file_size = 0",
            "damaged": "waiting",
            "in_subfolder": f"problem = 'unread' AND {relative_path_expr} RLIKE '/[^/=]+/'",
        }
        classified_df = with_columns(
            file_status_df,
            problem=f"coalesce({first_matching_label(problem_conditions)}, problem)",
        )
        return classified_df.dropna(subset="problem").drop("waiting")

    def unread_lines(self) -> DataFrame:
        """Return the order lines in readable files that the job has not consumed, with ``file`` and ``problem``."""
        files_df = (
            self.reconcile()
            .filter("problem IN ('unread', 'in_subfolder')")
            .select("file", "problem")
        )
        unread_files_df = store(files_df, "unread-files")
        reader = self.spark.read.schema(SCHEMAS["order_lines"])
        pruned_df = prune_files(
            reader.parquet(
                self.location, pathGlobFilter=_FEED_GLOB, recursiveFileLookup=True
            ),
            unread_files_df,
        )
        return skew_safe_join(
            pruned_df.selectExpr("*", "_metadata.file_path AS file"),
            unread_files_df,
            ["file"],
            "inner",
        )

    def taken_folders(self) -> list[str]:
        """Return the directories of processed batches. They are never read again and are safe to delete."""
        processed_batches = self._numbers("taken")
        inbox_dirs = [
            self._own(f"inbox/{_LANDED_AT_COLUMN}={landed_at}")
            for landed_at in sorted(self._numbers("inbox") & processed_batches)
        ]
        recovered_dirs = map(
            self._aside.batch_folder, sorted(self._aside.batches() & processed_batches)
        )
        return inbox_dirs + [
            folder for folder in recovered_dirs if storage.exists(self.spark, folder)
        ]

    @property
    def _aside(self) -> FileQuarantine:
        return FileQuarantine(self.spark, self._own("set_aside"))

    def _land_sound_files(self) -> DataFrame:
        """Run :meth:`_land`, quarantining corrupt files. A batch that fails on one commits nothing and is retried."""
        for _ in range(self.max_damaged + 1):
            quarantined_files = self._aside.waiting()
            try:
                return self._land(quarantined_files)
            except StreamingQueryException as error:
                corrupt_file, last_error = parse_unreadable_file_path(error), error
                if not corrupt_file or corrupt_file in quarantined_files:
                    raise
                self._aside.add(corrupt_file)
        raise InputError(f"{corrupt_file} cannot be read") from last_error

    def _land_replaced_files(self) -> None:
        """Retry each quarantined file that still exists and is not empty."""
        if not (quarantined_files := self._aside.waiting()):
            return
        scan_df = self.spark.read.schema(SCHEMAS["order_lines"]).parquet(
            self.location, pathGlobFilter=_FEED_GLOB
        )
        files_df = discovery.FileListing(
            self.spark, self.location, _FEED_GLOB
        ).filled.filter(f"{_FILE_PATH_COLUMN} IN ({literals(quarantined_files)})")
        corrupt_files = []
        for file, modified_ms in sorted(
            files_df.selectExpr(
                _FILE_PATH_COLUMN, "unix_millis(modificationTime)"
            ).collect()
        ):
            if not self._aside.land(
                file,
                modified_ms,
                scan_df.filter(f"{_FILE_PATH_COLUMN} = {literal(file)}"),
                self.job.prepare,
            ):
                corrupt_files.append(file)
        if len(corrupt_files) > self.max_damaged:
            raise InputError(f"{', '.join(corrupt_files)} cannot be read")

    def _land(self, excluded_files: list[str]) -> DataFrame:
        """Stream new files into the inbox and return the inbox as a DataFrame."""
        reader = discovery.file_stream_reader(
            self.spark, SCHEMAS["order_lines"], self.files_per_batch
        )
        stream_df = reader.parquet(self.location, pathGlobFilter=_FEED_GLOB)
        prepared_df = self.job.prepare(
            stream_df.filter(f"{_FILE_PATH_COLUMN} NOT IN ({literals(excluded_files)})")
            if excluded_files
            else stream_df
        )
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
        lines_df = with_columns(
            prepared_df, **{_LANDED_AT_COLUMN: "unix_millis(current_timestamp())"}
        )
        writer = lines_df.writeStream.trigger(availableNow=True).partitionBy(
            _LANDED_AT_COLUMN
        )
        writer.start(
            self._own("inbox"), "parquet", checkpointLocation=self._own("checkpoint")
        ).awaitTermination()
        return self.spark.read.schema(lines_df.schema).parquet(self._own("inbox"))

    def _own(self, name: str) -> str:
        return f"{self.job.folder}/{name}"

    def _numbers(self, folder: str) -> set[int]:
        names = (
            name.removeprefix(f"{_LANDED_AT_COLUMN}=")
            for name in storage.list_child_names(self.spark, self._own(folder))
        )
        return {int(name) for name in names if name.isdigit()}


def follow(feed: Feed, every: str | None = None) -> int:
    """Catch up with the feed and return the number of unreconciled files.

    Whenever those files change, they are published as ``unread_files`` in a run under the job's ``reconciliation``
    directory. If ``every`` is set, e.g. to '1 minute', poll at that interval until the job is stopped.
    """
    spark = feed.spark
    output_dir = f"{feed.job.folder}/reconciliation"
    previous_summary = None
    interval_query = (
        "SELECT unix_millis(timestamp_millis(0) + CAST(? AS interval)) / 1000"
    )
    poll_seconds = every and spark.sql(interval_query, args=[every]).first()[0]
    while True:
        feed.catch_up()
        with stored(feed.reconcile(), "unread-files") as unread_files_df:
            summary = unread_files_df.selectExpr(
                "count(1) AS files", "bit_xor(xxhash64(file, problem))"
            ).first()
            if summary != previous_summary:
                publish_run(spark, output_dir, "json", unread_files=unread_files_df)
                if summary.files:
                    _log.warning(
                        "%d file(s) of the feed have not been read as they are; see %s",
                        summary.files,
                        output_dir,
                    )
        if not every:
            return summary.files
        previous_summary = summary
        sleep(poll_seconds)


def replay(
    spark: SparkSession, table: str, job: FeedJob, batches: int = REPLAY_BATCHES
) -> None:
    """Backfill a new job's tables by streaming a stored order lines table in about ``batches`` batches.

    A table with enough files is streamed in place. If it has too few, or has file names that do not match the feed's
    glob, it is first rewritten into enough files to keep the cores busy in every batch.
    """
    history_df = spark.read.schema(SCHEMAS["order_lines"]).parquet(table)
    file_count = storage.count_files(history_df)
    if (
        file_count < batches
        or file_count > discovery.FileListing(spark, table, _FEED_GLOB).count
    ):
        table = f"{create_temp_dir(spark, 'feed')}/lines"
        line_count = history_df.count()
        parallelism = spark.sparkContext.defaultParallelism
        files_per_batch = max(
            min(line_count // (batches * MIN_LINES_PER_FILE), parallelism), 1
        )
        history_df.write.option(
            "maxRecordsPerFile", math.ceil(line_count / (batches * files_per_batch))
        ).parquet(table)
        file_count = discovery.FileListing(spark, table).count
    Feed(spark, table, job, math.ceil(file_count / batches)).catch_up()
