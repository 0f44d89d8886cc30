"""Record analysis runs and compare each venue's results between two runs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from menuledger.functions.sql import first_matching_label, literal
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    format_report,
    join_site_metrics,
)
from menuledger.operators.performance import compute_site_totals
from menuledger.plans.analysis import Analysis
from menuledger.sinks.runs import Run, read_run_metadata
from menuledger.workspace import run_concurrently

_INPUT_TABLES = ("menu_rows", "order_lines", "waste_log")
_INSIGHT_CHANGE_TYPES = ("new", "resolved", "lasting")


def record_run(analysis: Analysis, history_path: str) -> str:
    """Write each venue's ``totals``, ``classes`` and ``insights`` to a new run under ``history_path``; return its path.

    The run metadata holds the version, the settings and the ``input_rows`` counts. Earlier runs are not modified.
    """
    spark = analysis.tables.spark
    analysis.keep("items")
    with Run(spark, history_path, analysis.settings) as run:
        run.write_all(analysis.tables.input_reports(), "json")
        run.write("totals", compute_site_totals(analysis.performance), "parquet")
        run.write(
            "classes", analysis.classified.select(*ITEM_KEY, "menu_class"), "parquet"
        )
        run.write(
            "insights",
            analysis.insights.select(*ITEM_KEY, "issue", "kind", "summary"),
            "parquet",
        )
        row_counts = run_concurrently(
            spark, [analysis.tables[name].count for name in _INPUT_TABLES]
        )
        run.record["input_rows"] = dict(zip(_INPUT_TABLES, row_counts))
    return run.folder


def compare_runs(
    spark: SparkSession, earlier_run: str, later_run: str, output: str
) -> DataFrame:
    """Return both runs' totals, and counts of class and insight changes, for each venue in either recorded run.

    No raw input is read. Writes ``reclassified_items`` and ``changed_insights`` to a run under ``output``.
    ``version`` and ``settings`` come from the later run.
    """
    _, later_metadata = (
        read_run_metadata(spark, folder) for folder in (earlier_run, later_run)
    )

    def join_runs(table: str, join_keys: list[str], **columns: str) -> DataFrame:
        earlier_df, later_df = (
            spark.read.parquet(f"{folder}/{table}").selectExpr(
                *join_keys,
                *[f"{column} AS {prefix}_{alias}" for alias, column in columns.items()],
            )
            for prefix, folder in (("earlier", earlier_run), ("later", later_run))
        )
        return earlier_df.join(later_df, join_keys, "full")

    totals = join_runs(
        "totals", SITE_KEY, revenue="total_revenue", gp="total_gp_after_waste"
    )
    reclassified = join_runs("classes", ITEM_KEY, quadrant="menu_class").filter(
        "earlier_quadrant <> later_quadrant"
    )
    change_type = first_matching_label(
        {"new": "earlier_kind IS NULL", "resolved": "later_kind IS NULL"},
        otherwise="lasting",
    )
    insights = with_columns(
        join_runs("insights", [*ITEM_KEY, "issue"], kind="kind", summary="summary"),
        change=change_type,
    )
    with Run(spark, output) as run:
        run.record["compared"] = [earlier_run, later_run]
        run.write("reclassified_items", reclassified, "csv")
        run.write("changed_insights", insights.filter("change <> 'lasting'"), "csv")

    insight_counts = {
        f"{name}_insights": f"count_if(change = '{name}')"
        for name in _INSIGHT_CHANGE_TYPES
    }
    count_columns = ["reclassified_items", *insight_counts]
    reclassified_counts = aggregate(
        reclassified, SITE_KEY, reclassified_items="count(1)"
    )
    venues = join_site_metrics(
        totals,
        reclassified_counts,
        aggregate(insights, SITE_KEY, **insight_counts),
        zero=count_columns,
    )
    report = with_columns(
        venues,
        version=literal(later_metadata["version"]),
        settings=literal(json.dumps(later_metadata["settings"])),
    )
    amount_columns = ("earlier_revenue", "later_revenue", "earlier_gp", "later_gp")
    return format_report(
        report, "site_id", *amount_columns, *count_columns, "version", "settings"
    )
