"""Cross-venue queries: benchmarks and models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from menuledger.models import (
    archetypes,
    cross_prices,
    demand,
    elasticity,
    item_labels,
    no_shows,
)
from menuledger.operators import evaluation, peers, performance, spelling, till_exports
from menuledger.operators.frames import format_report
from menuledger.plans.analysis import Analysis
from menuledger.sinks.runs import publish_run
from menuledger.sources.tables import read_table
from menuledger.workspace import new_shared_path

# Train/test split date for the no-show model: bookings on or after it form the test set.
NO_SHOW_TEST_FROM = date(2024, 10, 1)


def chain_dish_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each venue's price and margin for a dish against the other venues that list it."""
    analysis = Analysis.of_folder(spark, folder)
    return peers.benchmark_dishes(analysis.classified, analysis.venues)


def venue_peer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank venues within their type by margin after waste, with the profit gap for underperformers."""
    analysis = Analysis.of_folder(spark, folder)
    return peers.rank_venues(
        performance.compute_site_totals(analysis.performance), analysis.venues
    )


def dish_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate dish names across all menus under a canonical name."""
    return spelling.cluster_dish_names(Analysis.of_folder(spark, folder).menu)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of charged prices, and the upper outlier threshold, per currency and course."""
    sales = till_exports.prepared_sales(read_table(spark, folder, "pos_export"))
    return format_report(
        peers.compute_price_quantiles(sales, read_table(spark, folder, "venues"))
    )


def price_elasticity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of demand for each course from historical price changes."""
    return elasticity.fit_elasticities(
        till_exports.prepared_sales(read_table(spark, folder, "pos_export"))
    )


def cross_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate own-price and cross-price effects on each dish's sales within its venue."""
    return cross_prices.estimate_cross_price_effects(
        till_exports.prepared_sales(read_table(spark, folder, "pos_export"))
    )


def daily_demand_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest each venue's last 14 trading days and return forecast and actual sales. Writes the error metrics."""
    backtest_results = demand.backtest(Analysis.of_folder(spark, folder).tally("day"))
    publish_run(
        spark,
        output or new_shared_path(spark, "demand"),
        "csv",
        errors=demand.compute_backtest_errors(backtest_results),
    )
    return backtest_results


def demand_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each venue's daily units sold for the 14 days after its sales history ends."""
    return demand.forecast_ahead(Analysis.of_folder(spark, folder).tally("day"))


def no_show_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each recent booking is lost, using a model trained on earlier bookings."""
    predictions = no_shows.train_and_test(
        read_table(spark, folder, "bookings"),
        NO_SHOW_TEST_FROM,
        output or new_shared_path(spark, "no-shows"),
    )
    return predictions.select("booking_id", "site_id", "lost", "probability")


def item_label_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of each label for every item, training on the manually labelled venues."""
    analysis = Analysis.of_folder(spark, folder)
    label_flags = evaluation.build_label_flags(analysis.tables["item_labels"])
    return item_labels.train_and_test(
        analysis.performance,
        label_flags,
        output or new_shared_path(spark, "item-labels"),
    )


def venue_archetype_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster venues into four archetypes by sales mix across courses. Writes each cluster's size and mean mix."""
    assignments = archetypes.assign_archetypes(
        archetypes.compute_course_shares(Analysis.of_folder(spark, folder).performance)
    )
    publish_run(
        spark,
        output or new_shared_path(spark, "archetypes"),
        "csv",
        profiles=archetypes.summarize_archetypes(assignments),
    )
    return assignments
