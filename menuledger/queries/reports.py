"""Jobs that export venue results for downstream consumers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from menuledger.plans.analysis import Analysis
from menuledger.plans.briefs import export_briefs
from menuledger.plans.full_analysis import run_full_analysis
from menuledger.plans.gated_publishing import PublicationStore
from menuledger.plans.insight_documents import export_insight_graphs
from menuledger.plans.report_sheets import export_report_sheets
from menuledger.plans.run_history import compare_runs, record_run
from menuledger.sources.tables import Locations, Tables
from menuledger.workspace import new_shared_path

# The earlier of the two compared runs uses only the data available before this date.
EARLIER_RUN_DATE = date(2024, 10, 1)
# Publishing is replayed on the data available before each of these dates, then on the full dataset.
PUBLISHING_DATES = (date(2024, 7, 1), date(2024, 10, 1))


def full_analysis(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis, write its outputs and return each venue's status and topline results."""
    return run_full_analysis(
        spark,
        Locations.in_folder(spark, folder),
        output or new_shared_path(spark, "analysis"),
    )


def insight_graph_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each venue's risks, opportunities and topline metrics as JSON, and read back the key fields."""
    return export_insight_graphs(
        Analysis.of_folder(spark, folder), output or new_shared_path(spark, "insights")
    ).selectExpr(
        "site_id",
        "graph.meta.venue_name AS venue_name",
        "graph.meta.uplift_high AS uplift_high",
        "array_join(graph.opportunities.insight_id, '|') AS opportunity_ids",
        "array_join(graph.risks.insight_id, '|') AS risk_ids",
        "document",
    )


def report_tables_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the nine report sheets and return the row count per venue and sheet."""
    return export_report_sheets(
        Analysis.of_folder(spark, folder), output or new_shared_path(spark, "sheets")
    )


def consultant_brief_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each venue's brief: topline, tables, scenarios, insights and action plan."""
    return export_briefs(
        Analysis.of_folder(spark, folder), output or new_shared_path(spark, "briefs")
    )


def analysis_run_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Record one run as of ``EARLIER_RUN_DATE`` and one on the full dataset, and return the changes per venue."""
    tables = Tables(spark, folder)
    history_path = output or new_shared_path(spark, "history")
    earlier_run = record_run(
        Analysis(tables.known_before(EARLIER_RUN_DATE)), f"{history_path}/runs"
    )
    later_run = record_run(Analysis(tables), f"{history_path}/runs")
    return compare_runs(spark, earlier_run, later_run, f"{history_path}/changes")


def health_gated_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each venue's published results after three runs that publish only venues passing the health check."""
    tables = Tables(spark, folder)
    publication_store = PublicationStore(
        spark, output or new_shared_path(spark, "publication")
    )
    for run_number, snapshot in enumerate(
        [*map(tables.known_before, PUBLISHING_DATES), tables], 1
    ):
        # The runs are months apart, so every venue that is still open has new POS lines.
        publication_store.run(snapshot, number=run_number, one_pass=True)
    return publication_store.toplines().select(
        "site_id",
        "status",
        "checked_run",
        "score",
        "published_run",
        "total_revenue",
        "total_gp_after_waste",
    )
