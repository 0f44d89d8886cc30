"""Queries for data quality checks and evaluation of the analysis results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.operators import (
    classification,
    diagnostics,
    evaluation,
    performance,
    validation,
)
from menuledger.operators.frames import SITE_KEY, with_columns, format_report
from menuledger.plans.analysis import Analysis
from menuledger.plans.cleanup import run_cleanup
from menuledger.plans.health_check import HealthCheck, check_health
from menuledger.sinks.runs import publish_run
from menuledger.sources.tables import Locations, Tables
from menuledger.workspace import new_shared_path, store


def validate_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a validation summary per venue and return the blocking errors and non-blocking warnings."""
    analysis = Analysis(
        Tables.from_locations(spark, Locations.in_folder(spark, folder))
    ).keep("input_summary")
    publish_run(
        spark,
        output or new_shared_path(spark, "validation"),
        "json",
        summary=analysis.input_summary,
    )
    return analysis.input_findings


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's validity, item and line counts, price statistics, date range, waste total and categories."""
    summary_df = with_columns(
        Analysis.of_folder(spark, folder).input_summary,
        categories="array_join(categories, '|')",
    )
    price_cols = ("mean_price", "min_price", "max_price")
    date_cols = ("first_time", "last_time", "span_days")
    return format_report(
        summary_df,
        "site_id",
        "valid",
        "item_count",
        "line_count",
        *price_cols,
        *date_cols,
        "total_waste_cost",
        "categories",
    )


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each venue's data volume, excluded records and suspicious prices."""
    return Analysis.of_folder(spark, folder).quality_profile.select(
        "site_id", *validation.PROFILE_COUNTS, "notes"
    )


def reliability_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the reliability of each venue's results based on data volume and coverage."""
    return Analysis.of_folder(spark, folder).reliability


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each venue's topline, category and line-level totals and report the discrepancies."""
    analysis = Analysis.of_folder(spark, folder).sharing("name")
    comparison_df = validation.compare_totals(
        performance.compute_site_totals(analysis.performance), analysis.categories
    )
    line_totals_df = validation.line_level_totals(
        analysis.tally("name"), analysis.dish_rates
    )
    unit_cols = ("topline_units", "category_units", "line_units", "unmatched_units")
    amount_cols = (
        "topline_revenue",
        "category_revenue",
        "line_revenue",
        "unallocated_waste",
    )
    return format_report(
        comparison_df.join(line_totals_df, SITE_KEY),
        "site_id",
        *unit_cols,
        *amount_cols,
        "units_mismatch",
        "revenue_mismatch",
    )


def diagnose_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data quality findings for each venue's raw menu, with their severity and penalty."""
    tables = Tables(spark, folder)
    return diagnostics.findings(
        diagnostics.compute_menu_counters(tables["venues"], tables["menu_rows"]),
        diagnostics.MENU_CHECKS,
    )


def diagnose_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data quality findings for each venue's raw sales, including menu coverage."""
    tables = Tables(spark, folder)
    name_profile_df = diagnostics.profile_sales_names(
        tables["menu_rows"], tables["order_lines"]
    )
    return diagnostics.findings(
        diagnostics.compute_sales_counters(tables["venues"], name_profile_df),
        diagnostics.SALES_CHECKS,
    )


def diagnose_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data quality findings for each venue's raw waste records."""
    tables = Tables(spark, folder)
    name_profile_df = diagnostics.profile_waste_names(
        tables["menu_rows"], tables["waste_log"]
    )
    return diagnostics.findings(
        diagnostics.compute_waste_counters(tables["venues"], name_profile_df),
        diagnostics.WASTE_CHECKS,
    )


def health_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return a health score and a go/no-go verdict for each venue's raw data."""
    verdicts_df = check_health(
        spark,
        Locations.in_folder(spark, folder),
        output or new_shared_path(spark, "health"),
    )
    return verdicts_df.drop("recommendations")


def health_finding_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate, loss-making, unmatched and dominant items that triggered each venue's findings."""
    return diagnostics.rank_finding_items(
        HealthCheck(Tables(spark, folder)).finding_items()
    )


def venue_data_cleanup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the standard cleanup and report removals and renames per venue, with health and revenue before and after."""
    return run_cleanup(
        Tables(spark, folder), output or new_shared_path(spark, "cleanup")
    )


def label_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recall of the analysis against hand-labelled Stars, Dogs, waste risks and opportunities."""
    analysis = Analysis.of_folder(spark, folder)
    return evaluation.compute_label_recall(
        evaluation.build_label_flags(analysis.tables["item_labels"]), analysis.items
    )


def _build_scorecard(analysis: Analysis) -> DataFrame:
    label_flags_df = evaluation.build_label_flags(analysis.tables["item_labels"])
    return evaluation.build_validation_scorecard(
        label_flags_df, classification.classify_by_rank(analysis.performance)
    )


def validation_scorecard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return five validation checks and a verdict for each labelled venue, and write each check's outcome."""
    scorecard_df = store(
        _build_scorecard(Analysis.of_folder(spark, folder)), "scorecard"
    )
    publish_run(
        spark,
        output or new_shared_path(spark, "scorecard"),
        "csv",
        checks=evaluation.unpivot_scorecard_checks(scorecard_df),
    )
    return scorecard_df


def scorecard_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scorecard check's outcome (passed, failed or skipped) and value, flagging suspicious values."""
    return evaluation.unpivot_scorecard_checks(
        _build_scorecard(Analysis.of_folder(spark, folder))
    )
