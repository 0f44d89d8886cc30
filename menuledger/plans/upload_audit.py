"""Reconcile uploaded menu, sales and waste records against the loaded data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.sql import first_matching_label
from menuledger.functions.text import clean_name
from menuledger.operators import loading
from menuledger.operators.frames import ITEM_KEY, aggregate, with_columns, union_all
from menuledger.operators.skew import skew_safe_join
from menuledger.plans.uploaded_files import standardise_uploads
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run
from menuledger.sources.headers import REQUIRED_COLUMNS, conform_records
from menuledger.sources.uploads import latest_file_ids, read_uploads
from menuledger.workspace import store

# Reasons for skipping a file; the first matching condition sets the status.
SKIPPED_FILE_STATUSES = {
    "ignored": "record_count IS NULL",
    "superseded": "is_latest IS NULL",
    "missing_columns": "size(missing_columns) > 0",
}
_RECORD_COLUMNS = ("file_id", "site_id", "file_name", "place", "fields")
_log = logging.getLogger(__name__)


def _skipped_records(
    records: DataFrame, latest_files: DataFrame, settings: Settings
) -> DataFrame:
    """Return the records excluded from the loaded data, each with its ``outcome`` and ``reason``."""
    conformed = skew_safe_join(
        conform_records(records, "file_name", "place", "fields"),
        latest_files,
        ["file_id"],
        "left_semi",
    )
    menu, sales, waste = (
        conformed.filter(f"file_kind = '{kind}'") for kind in ("menu", "sales", "waste")
    )
    menu_items = loading.flag_duplicate_names(
        loading.parse_menu(with_columns(menu, menu_row_id="record_no"))
    )
    menu_items = store(
        menu_items.select(*_RECORD_COLUMNS, "item_name", "drop_reason"),
        "uploaded-dishes",
    )
    lines = with_columns(
        loading.parse_lines(sales, settings.day_first),
        drop_reason=first_matching_label(loading.SALES_DROP_REASONS),
    )
    sales_and_waste = union_all(
        [
            lines.select(*_RECORD_COLUMNS, "item_name", "drop_reason"),
            waste.selectExpr(
                *_RECORD_COLUMNS, f"{clean_name('item_name')} AS item_name"
            ),
        ]
    )
    joined = skew_safe_join(
        sales_and_waste,
        menu_items.filter("drop_reason IS NULL").selectExpr(
            *ITEM_KEY, "TRUE AS listed"
        ),
        ITEM_KEY,
    )
    excluded = union_all([with_columns(menu_items, listed="TRUE"), joined]).filter(
        "drop_reason IS NOT NULL OR listed IS NULL"
    )
    return union_all(
        [
            records.filter("NOT kept").selectExpr(
                *_RECORD_COLUMNS,
                "'over_long' AS outcome",
                "'too_many_fields' AS reason",
            ),
            excluded.selectExpr(
                *_RECORD_COLUMNS,
                "IF(drop_reason IS NULL, 'unmatched', 'dropped') AS outcome",
                "coalesce(drop_reason, 'not_on_menu') AS reason",
            ),
        ]
    )


def _build_audit_trail(
    uploads: DataFrame, records: DataFrame, latest_files: DataFrame, skipped: DataFrame
) -> DataFrame:
    skip_counts = {
        outcome: f"count_if(outcome = '{outcome}')"
        for outcome in ("dropped", "unmatched")
    }
    files = uploads.select("file_id", "site_id", "file_kind", "file_name")
    for file_stats in (
        records.filter("place = 0").select("file_id", "missing_columns"),
        aggregate(
            records,
            ["file_id"],
            record_count="count(kept)",
            over_long="count_if(NOT kept)",
        ),
        aggregate(skipped, ["file_id"], **skip_counts),
        with_columns(latest_files, is_latest="TRUE"),
    ):
        files = files.join(file_stats, "file_id", "left")
    with_status = with_columns(
        files, status=first_matching_label(SKIPPED_FILE_STATUSES, otherwise="read")
    )
    with_counts = with_columns(
        with_status,
        **{
            name: f"IF(status = 'read', coalesce({name}, 0), NULL)"
            for name in skip_counts
        },
    )
    return with_columns(
        with_counts, loaded="record_count - over_long - dropped - unmatched"
    ).drop("is_latest")


def audit_uploads(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status of each menu, sales and waste upload, with its record counts by outcome.

    Only a venue's latest CSV file of each kind is loaded. Writes a run under ``output`` with all ``skipped_records``
    (file, position, fields and reason), and ``warnings`` for files with skipped records or missing columns.
    """
    records = standardise_uploads(read_uploads(spark, location), settings)
    latest_files = latest_file_ids(records.filter("place = 0"))
    skipped = _skipped_records(records, latest_files, settings)
    all_files = read_uploads(spark, location, pattern="*")
    uploads = all_files.filter(all_files["file_kind"].isin(*REQUIRED_COLUMNS))
    with Run(spark, output, settings) as run:
        run.write("skipped_records", skipped, "parquet")
        audit_trail = store(
            _build_audit_trail(
                uploads,
                records,
                latest_files,
                run.read("skipped_records", skipped.schema, "parquet"),
            ),
            "trail",
        )
        warnings = audit_trail.filter(
            "over_long > 0 OR dropped + unmatched > 0 OR size(missing_columns) > 0"
        )
        run.write("warnings", warnings, "json")
        if warning_count := warnings.count():
            _log.warning(
                "%d file(s) lost records or lack columns; each is listed in %s/warnings",
                warning_count,
                run.folder,
            )
    count_columns = ("record_count", "over_long", "dropped", "unmatched", "loaded")
    return audit_trail.select(
        "file_id", "site_id", "file_kind", "status", *count_columns
    )
