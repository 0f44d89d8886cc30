"""Quarantine unreadable feed files and recover their lines once they are readable.

A stream delivers each file once, and one corrupt file would block its batch and all later ones. Such a file gets a
quarantine entry and the stream skips it. Once the file is replaced, its lines are staged as a separate batch. A second
entry, written after the lines, acts as a commit marker, so they are processed exactly once across restarts.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.operators.frames import aggregate
from menuledger.sources.errors import parse_unreadable_file_path
from menuledger.sources.tables import empty_table
from menuledger.workspace import stored

_QUARANTINE_ENTRY_SCHEMA = "file string, modified bigint, landed_at bigint"


def _hash_file_path(file: str) -> str:
    return hashlib.sha256(file.encode()).hexdigest()


@dataclass(frozen=True)
class FileQuarantine:
    """The quarantine entries and recovered lines of one feed job, stored under ``folder``."""

    spark: SparkSession
    folder: str

    def add(self, file: str) -> None:
        """Record a file as quarantined before the stream skips it."""
        self._note(_hash_file_path(file), file=file)

    def waiting(self) -> list[str]:
        """Return the quarantined files that have not been recovered yet."""
        entries = self._names()
        pending_hashes = {path_hash for path_hash, _ in entries} - {
            path_hash for path_hash, landed_at in entries if landed_at
        }
        return sorted(
            json.loads(
                storage.read_text(self.spark, f"{self.folder}/notes/{path_hash}")
            )["file"]
            for path_hash in pending_hashes
        )

    def land(
        self,
        file: str,
        modified_ms: int,
        lines_df: DataFrame,
        prepare: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Stage a quarantined file's prepared lines. Return False and persist nothing if it is still corrupt."""
        landed_at = time.time_ns() // 1_000_000
        try:
            with stored(lines_df, "recovered-lines") as recovered_df:
                prepare(recovered_df).write.parquet(self.batch_folder(landed_at))
        except (PySparkException, Py4JJavaError) as error:
            if parse_unreadable_file_path(error) != file:
                raise
            return False
        self._note(
            f"{_hash_file_path(file)}-{landed_at}",
            file=file,
            modified=modified_ms,
            landed_at=landed_at,
        )
        return True

    def batches(self) -> set[int]:
        """Return the ``landed_at`` timestamps that identify the recovered batches."""
        return {int(landed_at) for _, landed_at in self._names() if landed_at}

    def batch_folder(self, landed_at: int) -> str:
        """Return the directory of a recovered batch listed by :meth:`batches`."""
        return f"{self.folder}/lines/{landed_at}"

    def files(self, last_processed_batch: int) -> DataFrame:
        """Return each quarantined ``file`` with the ``modified`` time of its processed version, or null if none."""
        reader = self.spark.read.schema(_QUARANTINE_ENTRY_SCHEMA)
        entries_df = (
            reader.json(f"{self.folder}/notes")
            if self._names()
            else empty_table(self.spark, _QUARANTINE_ENTRY_SCHEMA)
        )
        modified_ms_expr = (
            f"max(IF(landed_at <= {last_processed_batch}, modified, NULL))"
        )
        return aggregate(
            entries_df, ["file"], modified=f"timestamp_millis({modified_ms_expr})"
        )

    def _names(self) -> list[tuple[str, str]]:
        return [
            name.partition("-")[::2]
            for name in storage.list_child_names(self.spark, f"{self.folder}/notes")
        ]

    def _note(self, name: str, **entry: str | int) -> None:
        staging_path = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        storage.publish_text(
            self.spark, json.dumps(entry), staging_path, f"{self.folder}/notes/{name}"
        )
