"""Versioned job output, where each run atomically supersedes the previous one.

Every run writes to a new ``run-<number>`` folder and adds a completion marker last. The current output is the latest
complete run, so readers never see partial results, an interrupted job can simply be rerun, and no job ever deletes
or overwrites a file, regardless of its output path. The marker records the version and settings used for the run.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict
from functools import partial
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from menuledger import storage
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks import files
from menuledger.sources.errors import InputError
from menuledger.sources.tables import Tables
from menuledger.version import VERSION
from menuledger.workspace import MAX_CONCURRENT_JOBS

_COMPLETE = "_COMPLETE"
_log = logging.getLogger(__name__)


def _list_run_numbers(spark: SparkSession, output: str) -> list[int]:
    matches = (
        re.fullmatch(r"run-(\d{6,})", name)
        for name in storage.list_child_names(spark, output)
    )
    return sorted(int(match[1]) for match in matches if match)


def _run_folder(output: str, run_number: int) -> str:
    return f"{output}/run-{run_number:06d}"


def latest_run_folder(spark: SparkSession, output: str) -> str:
    """Return the folder of the job's latest complete run."""
    for run_number in reversed(_list_run_numbers(spark, output)):
        if storage.exists(spark, f"{_run_folder(output, run_number)}/{_COMPLETE}"):
            return _run_folder(output, run_number)
    raise InputError(f"There is no complete run in {output}")


def read_run_metadata(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read a complete run's metadata: ``version``, ``settings``, ``tables`` and any job-specific fields."""
    if not storage.exists(spark, f"{folder}/{_COMPLETE}"):
        raise InputError(f"{folder} is not a complete run")
    return json.loads(storage.read_text(spark, f"{folder}/{_COMPLETE}"))


class Run:
    """Context manager for a single job run. Tables are written concurrently in background threads.

    On exit, it waits for the writes to finish and marks the run complete unless an error occurred.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder = _run_folder(
            output, max(_list_run_numbers(spark, output), default=0) + 1
        )
        self.record: dict[str, Any] = {"version": VERSION, "settings": asdict(settings)}
        self._spark = spark
        self._folder_per_venue = settings.folder_per_venue
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        self._writes: dict[str, Future] = {}

    def __enter__(self) -> Self:
        # If two concurrent jobs pick the same run number, the second fails here, before writing any data.
        storage.write_bytes(self._spark, f"{self.folder}/_STARTED", b"")
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            for future in self._writes.values():
                future.result()
            metadata_json = json.dumps(
                {**self.record, "tables": sorted(self._writes)}, indent=2
            )
            storage.publish_text(
                self._spark,
                metadata_json,
                f"{self.folder}/_record",
                f"{self.folder}/{_COMPLETE}",
            )
            _log.info("Results are in %s", self.folder)

    def write(self, name: str, df: DataFrame, file_format: str) -> None:
        """Write one table asynchronously."""
        self._start(
            name, partial(files.write_table, df, f"{self.folder}/{name}", file_format)
        )

    def write_all(self, tables: Mapping[str, DataFrame], file_format: str) -> None:
        """Write multiple tables asynchronously, each under its name."""
        for name, df in tables.items():
            self.write(name, df, file_format)

    def write_per_venue(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        order: Sequence[str] = (),
        columns: Sequence[str] = (),
    ) -> None:
        """Write a table asynchronously, partitioned by venue; see :func:`menuledger.sinks.files.write_per_venue`."""
        self._start(
            name,
            partial(
                files.write_per_venue,
                df,
                f"{self.folder}/{name}",
                file_format,
                order,
                columns,
            ),
        )

    def write_for_venues(
        self, name: str, df: DataFrame, file_format: str, order: Sequence[str] = ()
    ) -> None:
        """Write venue results asynchronously, partitioned by venue if the ``folder_per_venue`` setting is enabled."""
        if self._folder_per_venue:
            self.write_per_venue(name, df, file_format, order)
        else:
            self.write(name, df, file_format)

    def read(self, name: str, schema: str | StructType, file_format: str) -> DataFrame:
        """Wait for one of this run's tables to finish writing, then read it back from storage."""
        self._writes[name].result()
        return files.read_output(
            self._spark, f"{self.folder}/{name}", schema, file_format
        )

    def _start(self, name: str, write_fn: Callable[[], None]) -> None:
        self._writes[name] = self._pool.submit(
            inheritable_thread_target(self._spark)(write_fn)
        )


def write_input_reports(input_tables: Tables, output: str, settings: Settings) -> None:
    """Write any input reports as a run under ``<output>/inputs``. Used by jobs that update tables in place."""
    if reports := input_tables.input_reports():
        with Run(input_tables.spark, f"{output}/inputs", settings) as run:
            run.write_all(reports, "json")


def publish_run(
    spark: SparkSession, output: str, file_format: str, **tables: DataFrame
) -> None:
    """Write the given tables as one complete run."""
    with Run(spark, output) as run:
        run.write_all(tables, file_format)
