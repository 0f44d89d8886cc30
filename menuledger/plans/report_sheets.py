"""Venue report sheets, stored as tables that can be read and refreshed per venue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from menuledger.operators.frames import SITE_KEY, aggregate, format_report, union_all
from menuledger.operators.performance import BENCHMARK_COLUMNS, ITEM_COLUMNS
from menuledger.operators.skew import skew_safe_join
from menuledger.operators.validation import PROFILE_COUNTS
from menuledger.plans.analysis import REPORT_GRAINS, Analysis
from menuledger.sinks.runs import write_input_reports
from menuledger.sinks.stored_table import StoredTable, venue_buckets
from menuledger.workspace import run_concurrently, min_shuffle_partitions

MENU_PERFORMANCE_COLUMNS = (*ITEM_COLUMNS, *BENCHMARK_COLUMNS, "menu_class", "tags")


def build_sheets(analysis: Analysis) -> dict[str, DataFrame]:
    """Return a DataFrame per sheet name, filtered to the venues in the analysis."""
    summaries = {
        "Menu_Performance": analysis.items.select(*MENU_PERFORMANCE_COLUMNS),
        "Category_Summary": analysis.categories,
        "Staff_Performance": analysis.staff,
        "Booking_Summary": analysis.booking_days,
        "Time_Monthly": analysis.months,
        "Time_DayOfWeek": analysis.weekdays,
        "Time_Dayparts": analysis.dayparts,
        "Data_Quality": analysis.quality_profile.unpivot(
            "site_id", list(PROFILE_COUNTS), "metric", "value"
        ),
    }
    sites = analysis.venues.select(SITE_KEY)
    sheets = {
        name: summary.join(sites, SITE_KEY, "left_semi")
        for name, summary in summaries.items()
    }
    sheets["Waste"] = skew_safe_join(analysis.waste, sites, SITE_KEY, "left_semi")
    return {name: format_report(sheet) for name, sheet in sheets.items()}


def _overwrite_venue_rows(
    rows: DataFrame, analysis: Analysis, location: str, file_format: str
) -> DataFrame:
    """Overwrite the analysed venues' data with ``rows``. A venue with no new rows has its old rows deleted."""
    table = StoredTable(
        rows.sparkSession,
        location,
        rows.schema.toDDL(),
        venue_buckets(analysis.settings),
        file_format,
    )
    table.replace_venues(analysis.venues, rows)
    return table.read()


def export_report_sheets(
    analysis: Analysis, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Refresh the nine sheets under ``output`` for the analysed venues, preserving the rows of all other venues.

    Each sheet is a Parquet or CSV :class:`StoredTable`. Returns row counts per venue and sheet, as read back.
    The input files of each refresh, and any rejected records, are listed in a run under ``inputs``.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError("Sheets are written as 'parquet' or 'csv'")
    with min_shuffle_partitions(analysis.tables.spark, analysis.spread.tasks):
        analysis.keep("menu", "waste_tally", tallies=REPORT_GRAINS).keep(
            "items", "waste"
        )
        sheets = build_sheets(analysis)
        writes = [
            partial(
                _overwrite_venue_rows, df, analysis, f"{output}/{name}", file_format
            )
            for name, df in sheets.items()
        ]
        written_sheets = zip(sheets, run_concurrently(analysis.tables.spark, writes))
    write_input_reports(analysis.tables, output, analysis.settings)
    sheet_rows = union_all(
        sheet.selectExpr("site_id", f"'{name}' AS sheet")
        for name, sheet in written_sheets
    )
    return aggregate(sheet_rows, ["site_id", "sheet"], row_count="count(1)")
