"""Produce cleaned files, a change log, and before-and-after health scores for each venue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from menuledger.operators import cleaning
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    format_report,
    union_all,
    join_site_metrics,
)
from menuledger.operators.performance import compute_site_totals
from menuledger.operators.spelling import suggest_menu_matches
from menuledger.plans.analysis import Analysis
from menuledger.plans.health_check import HealthCheck
from menuledger.settings import DEFAULTS, Settings
from menuledger.sinks.runs import Run
from menuledger.sources.exports import FILE_KIND_BY_TABLE
from menuledger.sources.tables import Tables
from menuledger.workspace import HIGH_COMPRESSION_CODEC, run_concurrently, store

_CHANGE_COUNTS = {
    **{
        f"{source}_removed": f"sum(IF(source = '{source}' AND change <> 'renamed', row_count, 0))"
        for source in ("menu", "sales", "waste")
    },
    "renamed_lines": "count_if(change = 'renamed')",
}


def _apply_cleanup_rules(raw: Analysis) -> dict[str, DataFrame]:
    tables = raw.tables
    # Duplicate rows add no menu items, so parse the distinct rows once and reuse them for loading and annotation.
    raw.parsed_menu = store(
        cleaning.deduplicate_menu_rows(tables["menu_rows"]), "dishes"
    )
    raw.keep("menu")
    suggestions = store(
        suggest_menu_matches(raw.tally("name"), raw.menu).filter(
            "suggested_item IS NOT NULL"
        ),
        "names",
    )
    line_counts = raw.tally("name").selectExpr(*ITEM_KEY, "raw_lines AS row_count")
    annotated = {
        "menu_rows": cleaning.annotate_menu(tables["menu_rows"], raw.parsed_menu),
        "order_lines": cleaning.annotate_sales(
            tables["order_lines"], suggestions, raw.settings.day_first, line_counts
        ),
        "waste_log": cleaning.annotate_waste(tables["waste_log"], raw.menu),
    }
    writes = [
        partial(store, df, "judged", codec=HIGH_COMPRESSION_CODEC)
        for df in annotated.values()
    ]
    return dict(zip(annotated, run_concurrently(tables.spark, writes)))


def _score_and_revenue(
    analysis: Analysis, check: HealthCheck, suffix: str
) -> DataFrame:
    return join_site_metrics(
        check.verdicts(),
        compute_site_totals(analysis.performance),
        zero=["total_revenue"],
    ).selectExpr(
        "site_id",
        f"score AS score_{suffix}",
        f"passed AS passed_{suffix}",
        f"total_revenue AS revenue_{suffix}",
    )


def run_cleanup(
    tables: Tables, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the menu, sales and waste, and return each venue's change counts and before-and-after score and revenue.

    The run under ``output`` contains the cleaned ``menu``, ``sales`` and ``waste`` as CSV readable by every job, the
    ``change_log``, and the ``remaining_findings``. Cleanup is idempotent: rerunning it on its output changes nothing.
    """
    spark = tables.spark
    raw = Analysis(tables, settings)
    check_before = HealthCheck(tables, settings, raw.keep_written_names(grains=()))
    annotated = _apply_cleanup_rules(raw)
    clean_tables = Tables(
        spark,
        venues=raw.venues,
        **{table: cleaning.select_clean_rows(df) for table, df in annotated.items()},
    )
    clean_analysis = Analysis(clean_tables, settings)
    change_log = store(
        union_all(
            cleaning.change_log(df, FILE_KIND_BY_TABLE[table])
            for table, df in annotated.items()
        ),
        "changes",
    )

    with Run(spark, output, settings) as run:
        for table in annotated:
            run.write_for_venues(
                FILE_KIND_BY_TABLE[table],
                clean_tables[table],
                "csv",
                clean_tables[table].columns[:1],
            )
        run.write_for_venues("change_log", change_log, "csv", ["source", "raw"])
        run.write_all(tables.input_reports(), "json")
        check_after = HealthCheck(
            clean_tables,
            settings,
            cleaning.to_raw_name_counts(clean_analysis.keep_tally("name")),
        )
        run.write_for_venues("remaining_findings", check_after.findings, "json")
        venue_metrics = join_site_metrics(
            _score_and_revenue(raw, check_before, "before"),
            _score_and_revenue(clean_analysis, check_after, "after"),
            aggregate(change_log, SITE_KEY, **_CHANGE_COUNTS),
            zero=list(_CHANGE_COUNTS),
        )
        metric_columns = [
            f"{name}_{suffix}"
            for name in ("score", "passed", "revenue")
            for suffix in ("before", "after")
        ]
        overview = format_report(
            venue_metrics, "site_id", *_CHANGE_COUNTS, *metric_columns
        )
        run.write("overview", overview, "parquet")
        return run.read("overview", overview.schema, "parquet")
