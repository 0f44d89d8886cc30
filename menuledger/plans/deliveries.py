"""Track the deliveries applied to a stored table and detect conflicting resubmissions.

A table applies each delivery name once. That makes reruns idempotent, but on its own would silently skip a folder that
has since gained files. Each delivery is therefore fingerprinted, and a resubmission must contain the same rows.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from menuledger import storage
from menuledger.operators.fingerprints import compute_venue_fingerprints, drop_row_ids
from menuledger.operators.frames import SITE_KEY, aggregate, union_all
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.files import read_output
from menuledger.sinks.runs import Run, latest_run_folder
from menuledger.sinks.stored_table import Batch, StoredTable
from menuledger.sources.discovery import with_file_problems
from menuledger.sources.exports import FILE_KIND_BY_TABLE
from menuledger.sources.tables import Tables
from menuledger.workspace import stored

_log = logging.getLogger(__name__)


class DeliveryTarget(Protocol):
    """A target that incrementally updates its ``table`` from deliveries of the raw table named by ``delivered``."""

    table: StoredTable
    delivered: str

    def apply(self, delivery: str, df: DataFrame, /) -> None:
        """Ingest a delivery, unless one with the same name has already been applied."""


def _find_changed_venues(recorded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return venues whose fingerprints differ. Aggregating, unlike joining, also compares rows with a null site ID."""
    signed_dfs = [
        recorded.selectExpr(
            "site_id", "row_count AS rows_taken", "-fingerprint AS gap"
        ),
        incoming.selectExpr(
            "site_id", "row_count AS rows_offered", "fingerprint AS gap"
        ),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("rows_taken", "rows_offered", "gap")
    }
    return (
        aggregate(union_all(signed_dfs), SITE_KEY, **sum_exprs)
        .filter("gap <> 0")
        .drop("gap")
    )


@dataclass(frozen=True)
class DeliveryLog:
    """An audit log of deliveries to one ``recipient``. Each has a :meth:`folder` under the recipient table's location.

    In that folder, the run under ``taken`` records the ``input_files``, any ``rejected_records``, and the fingerprints
    of the ``venues``. A run under ``conflicts`` lists the ``differing_venues`` and ``unread_files`` of a resubmission.
    """

    spark: SparkSession
    recipient: DeliveryTarget
    settings: Settings = DEFAULTS

    def name_of(self, location: str) -> str:
        """Return the delivery name for a location: its qualified path, unless it was already applied as given."""
        return (
            location
            if self._is_applied(location)
            else storage.qualify_path(self.spark, location)
        )

    def folder(self, delivery: str) -> str:
        """Return the delivery's log folder. The name is hashed because it may contain any character."""
        return f"{self.recipient.table.location}/deliveries/{hashlib.sha256(delivery.encode()).hexdigest()}"

    def offer(self, delivery: str, inputs: Tables) -> bool:
        """Apply a new delivery. Return False, leaving the table unchanged, if its name was applied with different rows.

        The log record is written first, so an applied delivery always has one and an interrupted call is safe to
        retry. A delivery that was applied directly to the recipient has no record and is accepted without verification.
        """
        df = inputs[self.recipient.delivered]
        record_path = f"{self.folder(delivery)}/taken"
        fingerprints = compute_venue_fingerprints(drop_row_ids(df))
        if not self._is_applied(delivery):
            self._write(
                record_path,
                delivery,
                {"venues": fingerprints, **inputs.input_reports()},
            )
        elif not storage.exists(self.spark, record_path):
            _log.warning(
                "The delivery %s has been applied before, with no record of what it held",
                delivery,
            )
        elif not self._agrees(
            delivery,
            latest_run_folder(self.spark, record_path),
            fingerprints,
            inputs.files,
        ):
            return False
        self.recipient.apply(delivery, df)
        return True

    def _is_applied(self, delivery: str) -> bool:
        return self.recipient.table.has_applied(Batch(delivery))

    def _agrees(
        self,
        delivery: str,
        record_path: str,
        fingerprints: DataFrame,
        files: DataFrame | None,
    ) -> bool:
        """Return whether a resubmission matches the recorded fingerprints, writing a conflict report if it does not."""
        recorded = read_output(
            self.spark, f"{record_path}/venues", fingerprints.schema, "json"
        )
        conflicts = {}
        with stored(
            _find_changed_venues(recorded, fingerprints), "differing-venues"
        ) as changed_venues:
            if changed_venues.isEmpty():
                return True
            if files is not None and storage.exists(
                self.spark, f"{record_path}/input_files"
            ):
                conflicts["unread_files"] = self._unread_files(
                    files, f"{record_path}/input_files"
                )
            output = f"{self.folder(delivery)}/conflicts"
            self._write(
                output, delivery, {"differing_venues": changed_venues, **conflicts}
            )
        _log.warning(
            "The delivery %s was applied with other rows, so nothing is taken in; see %s",
            delivery,
            output,
        )
        return False

    def _unread_files(self, files: DataFrame, listing_path: str) -> DataFrame:
        name = self.recipient.delivered
        recorded = read_output(self.spark, listing_path, files.schema, "json")
        current, previous = (
            listing.filter(f"source = '{FILE_KIND_BY_TABLE.get(name, name)}'")
            for listing in (files, recorded)
        )
        return (
            with_file_problems(current, previous, "file_size")
            .dropna(subset="problem")
            .select("file", "file_size", "problem")
        )

    def _write(self, output: str, delivery: str, tables: dict[str, DataFrame]) -> None:
        with Run(self.spark, output, self.settings) as run:
            run.record["delivery"] = delivery
            run.write_all(tables, "json")
