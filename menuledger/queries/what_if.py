"""Queries for price and cost what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menuledger.models.price_plan import plan_prices
from menuledger.operators import scenarios
from menuledger.operators.frames import ITEM_KEY, format_report
from menuledger.plans.analysis import Analysis
from menuledger.settings import DEFAULTS


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """What an 8% rise on Stars and Strategic Anchors does to each item's volume, revenue and profit."""
    items_df = Analysis.of_folder(spark, folder).items
    scenario_df = scenarios.simulate_price_change(
        items_df,
        scenarios.IS_PREMIUM,
        DEFAULTS.premium_price_change,
        DEFAULTS.elasticity,
    )
    return format_report(
        scenario_df,
        *ITEM_KEY,
        "selected",
        "new_price",
        "new_units",
        "new_waste_qty",
        "new_revenue",
        "new_gp_after_waste",
    )


def cost_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate each item's profit after 5% ingredient cost inflation with prices unchanged."""
    scenario_df = scenarios.cost_inflation(
        Analysis.of_folder(spark, folder).performance, DEFAULTS.cost_inflation
    )
    return format_report(
        scenario_df,
        *ITEM_KEY,
        "revenue",
        "gp_after_waste",
        "new_cost",
        "new_gp_after_waste",
        "delta_gp_after_waste",
    )


def scenario_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four standard scenarios for every venue, with the direction of each profit change."""
    return format_report(Analysis.of_folder(spark, folder).scenarios)


def price_sensitivity_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each category over a grid of price changes and elasticities, with the best change per elasticity."""
    return scenarios.price_sensitivity_grid(
        Analysis.of_folder(spark, folder).performance
    )


def breakeven_price_rise(spark: SparkSession, folder: str) -> DataFrame:
    """Find each venue's smallest uniform price increase that offsets 5% ingredient cost inflation."""
    return scenarios.breakeven_price_rise(Analysis.of_folder(spark, folder).performance)


def menu_price_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the item prices that maximise each venue's profit after waste, subject to at most 5% volume loss."""
    return format_report(plan_prices(Analysis.of_folder(spark, folder).performance))
