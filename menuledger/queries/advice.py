"""Queries for risks, opportunities and recommended actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.models import uncertainty
from menuledger.operators import insights, performance
from menuledger.operators.frames import ITEM_KEY, format_report
from menuledger.operators.rankings import DEFAULT_TOP_K
from menuledger.plans.analysis import Analysis

_ISSUE_COLUMNS = (*ITEM_KEY, "issue", "category", "severity", "impact")
_SCORE_COLUMNS = ("impact_low", "impact_high", "strength", "urgency")


def item_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Return loss-making, high-waste and low-volume items, with the impact of each risk."""
    return format_report(
        insights.detect_issues(Analysis.of_folder(spark, folder).items, ("risk",)),
        *_ISSUE_COLUMNS,
    )


def item_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate items for a price increase or waste reduction, with the impact of each opportunity."""
    return format_report(
        insights.detect_issues(
            Analysis.of_folder(spark, folder).items, ("opportunity",)
        ),
        *_ISSUE_COLUMNS,
    )


def margin_uplift_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's profit uplift at a margin five percentage points above its venue's."""
    benchmarked = performance.with_benchmarks(
        Analysis.of_folder(spark, folder).performance
    )
    return format_report(
        insights.with_margin_uplift(benchmarked),
        *ITEM_KEY,
        "target_margin",
        "uplift",
        "uplift_low",
        "uplift_high",
    )


def item_result_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap sales and waste to estimate each item's uplift interval and the stability of its menu class."""
    analysis = Analysis.of_folder(spark, folder)
    intervals = uncertainty.compute_bootstrap_intervals(
        analysis.menu, analysis.sales, analysis.parsed_waste
    )
    return intervals.withColumnsRenamed(
        {"uplift_from": "uplift_p05", "uplift_to": "uplift_p95"}
    )


def scored_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return all risks and opportunities, ranked, with impact range, strength, urgency and confidence."""
    scored = Analysis.of_folder(spark, folder).sharing("name", "day").scored_insights
    columns = (
        *ITEM_KEY,
        "issue",
        "kind",
        "insight_id",
        *_SCORE_COLUMNS,
        "confidence",
        "tags",
        "ordinal",
        "summary",
    )
    return format_report(scored, *columns)


def top_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's top ten opportunities and top ten risks."""
    top_ranked = Analysis.of_folder(spark, folder).insights.filter(
        f"ordinal <= {DEFAULT_TOP_K}"
    )
    return format_report(
        top_ranked, "site_id", "kind", "ordinal", "item_name", "issue", *_SCORE_COLUMNS
    )


def profit_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's uplift range and its conservative, target and optimistic profit projections."""
    return format_report(
        Analysis.of_folder(spark, folder).sharing("name", "day").projection
    )


def waste_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's waste risks and potential savings, with the highest-priority items."""
    analysis = Analysis.of_folder(spark, folder)
    return format_report(
        insights.build_waste_strategy(analysis.insights, analysis.menu_sites)
    )


def opportunity_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's top ten opportunities across pricing, promotion, categories, waste and low-demand days."""
    return format_report(Analysis.of_folder(spark, folder).opportunities)


def risk_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's top ten risks across overpriced items, true Dogs, high waste and marginal categories."""
    return format_report(Analysis.of_folder(spark, folder).risks)


def action_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return a short action plan for each venue: what to protect, fix and test."""
    return format_report(Analysis.of_folder(spark, folder).keep("items").action_plan)
