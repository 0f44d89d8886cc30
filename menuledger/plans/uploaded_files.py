"""Analyse venues directly from their uploaded CSV files. Every run lists its ``input_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.sql import first_matching_label
from menuledger.operators.frames import (
    SITE_KEY,
    aggregate,
    with_columns,
    format_report,
    join_site_metrics,
)
from menuledger.operators.gates import get_first_failed_gate
from menuledger.plans.analysis import Analysis
from menuledger.plans.report_sheets import MENU_PERFORMANCE_COLUMNS
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run
from menuledger.sources import csv_records, headers
from menuledger.sources.tables import Tables
from menuledger.sources.uploads import input_files, latest_uploads, read_uploads
from menuledger.workspace import store

# Reasons for excluding a venue from analysis; the first matching condition sets the status.
REJECTION_RULES = {
    "missing_file": "required_files < 2",
    "missing_columns": "incomplete_files > 0",
    "rejected": "failed_gate IS NOT NULL",
    "invalid": "item_count = 0 OR line_count = 0",
}
_SUMMARY_METRICS = (
    "item_count",
    "line_count",
    "total_revenue",
    "total_waste_cost",
    "total_gp_after_waste",
)


def standardise_uploads(uploads: DataFrame, settings: Settings) -> DataFrame:
    """Decode and parse menu, sales and waste uploads, materialising the records once for all downstream steps."""
    files = csv_records.decode_files(uploads, *headers.REQUIRED_COLUMNS)
    return store(
        csv_records.split_records(
            headers.resolve_headers(files, settings.header_aliases)
        ),
        "uploaded-records",
    )


def scan_uploads(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Parse every uploaded CSV file into records, and return each file's encoding, headers and record counts.

    Writes a run under ``output`` with all ``kept_records`` (null-padded, with file ID and record number) and the
    ``rejected_records`` that have too many fields.
    """
    records = store(
        csv_records.split_records(
            csv_records.decode_files(read_uploads(spark, location))
        ),
        "records",
    )
    valid_records = records.filter("kept").selectExpr(
        "file_id", "site_id", "record_no", f"{csv_records.PADDED_FIELDS} AS fields"
    )
    with Run(spark, output) as run:
        run.write_all(
            {
                "kept_records": valid_records,
                "rejected_records": csv_records.rejected_records(records),
            },
            "parquet",
        )
        run.write(
            "input_files", input_files(location, records.filter("place = 0")), "json"
        )
    return csv_records.scan_report(records)


def conform_uploads(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map the headers of menu, sales and waste uploads, and return the source header for each required column.

    Writes a run under ``output`` with the usable files' ``standard_records``, and the ``unusable_files`` with their
    missing and available columns.
    """
    records = standardise_uploads(read_uploads(spark, location), settings)
    with Run(spark, output, settings) as run:
        run.write(
            "input_files", input_files(location, records.filter("place = 0")), "json"
        )
        run.write("standard_records", headers.conform_records(records), "parquet")
        run.write("unusable_files", headers.find_unusable_files(records), "parquet")
    return headers.header_report(records)


def _read_till_files(spark: SparkSession, location: str) -> DataFrame:
    return csv_records.decode_files(
        read_uploads(spark, location, default_kind="pos"), "pos"
    )


def read_till_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read all till exports at ``location`` as nine string columns. In a plain folder, every CSV file is read."""
    return headers.parse_till_records(_read_till_files(spark, location))


def export_till_uploads(
    spark: SparkSession, location: str, output: str, file_format: str = "parquet"
) -> None:
    """Write the records returned by :func:`read_till_uploads` as ``pos_export`` to a run under ``output``."""
    files = _read_till_files(spark, location)
    with Run(spark, output) as run:
        run.write("pos_export", headers.parse_till_records(files), file_format)
        run.write(
            "input_files",
            input_files(location, files.select("file_id").distinct()),
            "json",
        )


def _records_to_tables(
    spark: SparkSession, records: DataFrame, venues: DataFrame
) -> Tables:
    def select_records(file_kind: str, id_column: str) -> DataFrame:
        df = records.filter(f"file_kind = '{file_kind}'")
        return df.selectExpr(
            f"record_no AS {id_column}", "site_id", *headers.REQUIRED_COLUMNS[file_kind]
        )

    return Tables(
        spark,
        venues=venues,
        menu_rows=select_records("menu", "menu_row_id"),
        order_lines=select_records("sales", "line_id"),
        waste_log=select_records("waste", "waste_id"),
    )


def _outcomes(analysis: Analysis) -> DataFrame:
    venues = join_site_metrics(
        analysis.venues,
        get_first_failed_gate(analysis.gates),
        aggregate(analysis.items, SITE_KEY, item_count="count(1)"),
        aggregate(analysis.tally("day"), SITE_KEY, line_count="sum(line_count)"),
        analysis.topline,
        zero=["item_count", "line_count"],
    )
    with_status = with_columns(
        venues, status=first_matching_label(REJECTION_RULES, otherwise="analysed")
    )
    return with_status.drop("required_files", "incomplete_files", "failed_gate")


def analyse_uploads(
    spark: SparkSession, location: str, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Analyse each venue's latest menu, sales and optional waste upload, and return its status and totals.

    Writes a run under ``output`` with each analysed venue's ``item_performance`` (CSV) and ``summary`` (JSON), the
    ``refused_files`` with their missing and available columns, and the ``rejected_records`` that have too many fields.
    """
    records = standardise_uploads(
        latest_uploads(read_uploads(spark, location)), settings
    )
    venues = aggregate(
        records.filter("place = 0"),
        SITE_KEY,
        required_files="count_if(file_kind <> 'waste')",
        incomplete_files="count_if(size(missing_columns) > 0)",
    )
    tables = _records_to_tables(spark, headers.conform_records(records), venues)
    analysis = Analysis(tables, settings).keep(tallies=("name", "day")).keep("items")
    outcomes = store(format_report(_outcomes(analysis)), "upload-outcomes")

    analysed_venues = outcomes.filter("status = 'analysed'")
    items = analysis.items.join(analysed_venues, SITE_KEY, "left_semi").select(
        *MENU_PERFORMANCE_COLUMNS
    )
    with Run(spark, output, settings) as run:
        run.write_for_venues("item_performance", items, "csv")
        run.write_for_venues("summary", analysed_venues.drop("status"), "json")
        run.write(
            "input_files", input_files(location, records.filter("place = 0")), "json"
        )
        run.write("refused_files", headers.find_unusable_files(records), "json")
        run.write("rejected_records", csv_records.rejected_records(records), "json")
    metric_exprs = [
        f"IF(status = 'analysed', {name}, NULL) AS {name}" for name in _SUMMARY_METRICS
    ]
    return outcomes.selectExpr("site_id", "status", *metric_exprs)
