"""Gross profit before and after waste, by item, category and venue.

Window functions here and in downstream operators run over one row per menu item, so partition size is bounded by
menu size regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import cast_money, ratio, total
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    join_site_metrics,
)

ITEM_COLUMNS = (
    *ITEM_KEY,
    "category",
    "sell_price",
    "cost_per_unit",
    "gp_pct",
    "units_sold",
    "waste_qty",
    "waste_cost",
    "revenue",
    "gross_profit",
    "gp_after_waste",
    "gp_pct_after_waste",
)
BENCHMARK_COLUMNS = (
    "margin_contribution_pct",
    "waste_contribution_pct",
    "cat_avg_gp_pct",
    "cat_gp_pct",
    "cat_gp_pct_after_waste",
    "gp_vs_cat_pct_points",
)


def item_performance(
    menu: DataFrame, sales_by_item: DataFrame, waste_by_item: DataFrame | None = None
) -> DataFrame:
    """Compute units, revenue, waste and profit at menu prices for every menu item, including unsold items."""
    with_sales = menu.join(
        sales_by_item.select(*ITEM_KEY, "units_sold"), ITEM_KEY, "left"
    )
    if waste_by_item is None:
        with_waste = with_columns(with_sales, waste_qty="0BD")
    else:
        with_waste = with_sales.join(
            waste_by_item.select(*ITEM_KEY, "waste_qty"), ITEM_KEY, "left"
        )
    return with_columns(
        with_columns(
            with_waste,
            units_sold="coalesce(units_sold, 0)",
            waste_qty="coalesce(waste_qty, 0BD)",
        ),
        waste_cost=cast_money("waste_qty * cost_per_unit"),
        revenue=cast_money("units_sold * sell_price"),
        gross_profit=cast_money("units_sold * gp_per_unit"),
        gp_after_waste=cast_money("gross_profit - waste_cost"),
        gp_pct_after_waste=ratio("gp_after_waste", "revenue"),
    )


def compute_site_totals(performance: DataFrame) -> DataFrame:
    """Aggregate item performance per venue, with margins computed as ratios of the totals."""
    totals = aggregate(
        performance,
        SITE_KEY,
        total_units_sold="sum(units_sold)",
        total_revenue=total("revenue"),
        total_gp=total("gross_profit"),
        total_waste_cost=total("waste_cost"),
        total_gp_after_waste=total("gp_after_waste"),
    )
    return with_columns(
        totals,
        avg_gp_pct=ratio("total_gp", "total_revenue"),
        avg_gp_pct_after_waste=ratio("total_gp_after_waste", "total_revenue"),
    )


def build_topline_summary(performance: DataFrame, sales_by_day: DataFrame) -> DataFrame:
    """Return :func:`compute_site_totals` with each venue's number of days with sales."""
    day_counts = aggregate(sales_by_day, SITE_KEY, days_of_data="count(sale_date)")
    return join_site_metrics(
        compute_site_totals(performance), day_counts, zero=["days_of_data"]
    )


def build_category_summary(performance: DataFrame) -> DataFrame:
    """Compute totals and margins per venue and category."""
    totals = aggregate(
        performance,
        ["site_id", "category"],
        units_sold="sum(units_sold)",
        total_revenue=total("revenue"),
        total_gp=total("gross_profit"),
        total_waste=total("waste_cost"),
        total_gp_after_waste=total("gp_after_waste"),
    )
    return with_columns(
        totals,
        gp_pct=ratio("total_gp", "total_revenue"),
        gp_pct_after_waste=ratio("total_gp_after_waste", "total_revenue"),
    )


def with_benchmarks(performance: DataFrame) -> DataFrame:
    """Add venue-level and category-level benchmark columns to each item."""
    over_site = "OVER (PARTITION BY site_id)"
    over_category = "OVER (PARTITION BY site_id, category)"
    sum_columns = ("revenue", "gross_profit", "waste_cost", "gp_after_waste")
    # Apply the venue window first so the category window can reuse its shuffle.
    with_site = with_columns(
        performance,
        **{
            f"site_{name}": cast_money(f"sum({name}) {over_site}")
            for name in sum_columns
        },
    )
    with_category = with_columns(
        with_site,
        cat_avg_gp_pct=f"avg(gp_pct) {over_category}",
        **{
            f"cat_{name}": cast_money(f"sum({name}) {over_category}")
            for name in sum_columns
            if name != "waste_cost"
        },
    )
    return with_columns(
        with_category,
        margin_contribution_pct=ratio("gross_profit", "site_gross_profit"),
        waste_contribution_pct=ratio("waste_cost", "site_waste_cost"),
        site_gp_pct_after_waste=ratio("site_gp_after_waste", "site_revenue"),
        cat_gp_pct=ratio("cat_gross_profit", "cat_revenue"),
        cat_gp_pct_after_waste=ratio("cat_gp_after_waste", "cat_revenue"),
        gp_vs_cat_pct_points="round((gp_pct - cat_avg_gp_pct) * 100, 10)",
    )
