"""Order-level metrics: approximate order counts and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import total
from menuledger.functions.times import month_label, month_start
from menuledger.operators.frames import ITEM_KEY, SITE_KEY, aggregate, with_columns
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store

# HyperLogLog with 2^14 registers has a standard error of 0.8% and is nearly exact below 1,000 orders.
SKETCH_LOG_SIZE = 14
MIN_PAIR_ORDERS = 2


def estimate_orders(
    sales: DataFrame, menu: DataFrame, line_counts: DataFrame | None = None
) -> DataFrame:
    """Estimate order count and average order value per venue and month, plus an 'all' rollup across months.

    Sales lines are joined to menu prices and aggregated into one HyperLogLog sketch per venue and month. The rollup
    merges these sketches, so an order that spans months is counted once in 'all'.
    """
    priced_sales = skew_safe_join(
        sales.filter("order_id IS NOT NULL"),
        menu.select(*ITEM_KEY, "sell_price"),
        ITEM_KEY,
        "left",
        line_counts,
    )
    monthly_totals = aggregate(
        with_columns(priced_sales, month=month_start("order_time")),
        ["site_id", "month"],
        lines="count(1)",
        revenue=total("CAST(qty AS int) * sell_price"),
        orders=f"hll_sketch_agg(order_id, {SKETCH_LOG_SIZE})",
    )
    period_totals = aggregate(
        with_columns(
            monthly_totals, year_month=f"explode(array({month_label('month')}, 'all'))"
        ),
        ["site_id", "year_month"],
        line_count="sum(lines)",
        revenue=total("revenue"),
        approx_orders="greatest(hll_sketch_estimate(hll_union_agg(orders)), 1)",
    )
    return with_columns(
        period_totals, revenue_per_order="CAST(revenue AS double) / approx_orders"
    )


def build_baskets(
    sales: DataFrame, menu: DataFrame, line_counts: DataFrame | None = None
) -> DataFrame:
    """Count ``orders`` per venue and distinct set of menu ``items``. Basket size is bounded by menu size."""
    matched_sales = skew_safe_join(
        sales.filter("order_id IS NOT NULL"),
        menu.select(*ITEM_KEY, "item_id"),
        ITEM_KEY,
        "inner",
        line_counts,
    )
    orders = aggregate(
        matched_sales, ["site_id", "order_id"], items="sort_array(collect_set(item_id))"
    )
    return store(aggregate(orders, ["site_id", "items"], orders="count(1)"), "baskets")


def find_dish_pairings(
    baskets: DataFrame, classified_items: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_orders`` orders, given the output of :func:`build_baskets`.

    Each pair is returned in both directions. ``confidence`` is the share of the item's orders that also contain the
    partner, and ``lift`` is that confidence divided by the partner's share of all the venue's orders.
    """
    basket_items = baskets.selectExpr("*", "posexplode(items) AS (place, item_id)")
    pairs = aggregate(
        with_columns(
            basket_items, partner_id="explode(slice(items, place + 2, size(items)))"
        ),
        ["site_id", "item_id", "partner_id"],
        pair_orders="sum(orders)",
    ).filter(f"pair_orders >= {min_orders}")
    directed_pairs = pairs.selectExpr(
        "site_id",
        "pair_orders",
        "stack(2, item_id, partner_id, partner_id, item_id) AS (item_id, partner_id)",
    )
    item_counts = aggregate(
        basket_items, ["site_id", "item_id"], item_orders="sum(orders)"
    ).join(classified_items, ["site_id", "item_id"])
    items = item_counts.selectExpr(
        "site_id", "item_id", "item_name", "item_orders", "menu_class AS item_class"
    )
    partners = items.toDF(*[name.replace("item", "partner") for name in items.columns])
    with_totals = items.join(
        aggregate(baskets, SITE_KEY, site_orders="sum(orders)"), SITE_KEY
    )
    return (
        directed_pairs.join(with_totals, ["site_id", "item_id"])
        .join(partners, ["site_id", "partner_id"])
        .selectExpr(
            *ITEM_KEY,
            "partner_name",
            *[f"{scope}_orders" for scope in ("pair", "item", "partner", "site")],
            "pair_orders / item_orders AS confidence",
            "CAST(pair_orders AS double) * site_orders / (CAST(item_orders AS double) * partner_orders) AS lift",
            "item_class",
            "partner_class",
        )
    )
