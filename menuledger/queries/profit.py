"""Queries for item, category and venue profitability, and for menu item classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.operators import classification, performance, pruning, rankings
from menuledger.operators.frames import ITEM_KEY, format_report
from menuledger.plans.analysis import Analysis


def item_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, revenue and gross profit before and after waste for every menu item."""
    return format_report(
        Analysis.of_folder(spark, folder).performance, *performance.ITEM_COLUMNS
    )


def topline_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's topline revenue, profit, waste and margins."""
    return format_report(
        Analysis.of_folder(spark, folder).sharing("name", "day").topline
    )


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit and waste by venue and menu category."""
    return format_report(Analysis.of_folder(spark, folder).categories)


def item_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's share of venue profit and waste, and its margin relative to its category."""
    benchmarked_df = performance.with_benchmarks(
        Analysis.of_folder(spark, folder).performance
    )
    return format_report(
        benchmarked_df, *ITEM_KEY, "category", *performance.BENCHMARK_COLUMNS
    )


def menu_engineering(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each item as Star, Plowhorse, Puzzle or Dog, and include its venue's cutoffs and medians."""
    cutoff_cols = (
        "cutoff_quantile",
        "volume_cutoff",
        "margin_cutoff",
        "median_units",
        "median_gp_pct",
    )
    return format_report(
        Analysis.of_folder(spark, folder).classified,
        *ITEM_KEY,
        "units_sold",
        "gp_pct",
        *cutoff_cols,
        "menu_class",
    )


def consultant_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's tags: anchor, pricing opportunity, pricing risk or waste problem."""
    return Analysis.of_folder(spark, folder).items.select(*ITEM_KEY, "tags")


def rank_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Classify sold items by volume and margin percentile rank, and flag slow sellers."""
    ranked_df = classification.classify_by_rank(
        Analysis.of_folder(spark, folder).performance
    )
    return format_report(
        ranked_df,
        *ITEM_KEY,
        "units_sold",
        "margin_pct",
        "volume_rank",
        "margin_rank",
        "quadrant",
        "slow_seller",
    )


def after_waste_reclassification(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each item's class before and after waste to identify Stars downgraded by waste costs."""
    return classification.reclassify_after_waste(
        Analysis.of_folder(spark, folder).classified
    )


def quarterly_class_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each item by quarter to identify seasonal items."""
    analysis = Analysis.of_folder(spark, folder)
    return classification.classify_by_quarter(analysis.tally("quarter"), analysis.menu)


def top_profit_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's top ten items by gross profit."""
    top_df = rankings.get_top_profit_items(Analysis.of_folder(spark, folder).classified)
    metric_cols = (
        "units_sold",
        "revenue",
        "gross_profit",
        "waste_cost",
        "gp_after_waste",
    )
    return format_report(
        top_df,
        "site_id",
        "ordinal",
        "item_name",
        "category",
        "menu_class",
        *metric_cols,
    )


def top_items_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most profitable items per venue and menu class."""
    top_df = rankings.get_top_items_per_class(
        Analysis.of_folder(spark, folder).classified
    )
    metric_cols = (
        "units_sold",
        "revenue",
        "gross_profit",
        "gp_after_waste",
        "gp_pct_after_waste",
    )
    return format_report(
        top_df,
        "site_id",
        "menu_class",
        "ordinal",
        "item_name",
        "category",
        *metric_cols,
    )


def top_waste_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each venue's top ten items by waste cost, with their share of its total waste."""
    top_df = rankings.get_top_waste_items(
        performance.with_benchmarks(Analysis.of_folder(spark, folder).performance)
    )
    metric_cols = (
        "units_sold",
        "waste_cost",
        "gp_after_waste",
        "top_waste_cost",
        "top_waste_share",
    )
    return format_report(top_df, "site_id", "ordinal", "item_name", *metric_cols)


def iterative_menu_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively prune loss-making and underperforming items until none remain, and report which are removed."""
    return format_report(
        pruning.prune_menus(Analysis.of_folder(spark, folder).performance)
    )
