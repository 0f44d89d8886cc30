"""Cross-venue benchmarks. A peer group can include most venues, so no group is shuffled to a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import ratio
from menuledger.operators.frames import ITEM_KEY, SITE_KEY, aggregate, with_columns
from menuledger.operators.loading import normalize_categories
from menuledger.operators.skew import (
    skew_safe_join,
    exact_median,
    exact_quantiles,
    distinct_value_positions,
)
from menuledger.operators.validation import SUSPICIOUS_PRICE_FACTOR
from menuledger.workspace import store

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _get_venue_currencies(venues: DataFrame) -> DataFrame:
    return venues.filter("currency IS NOT NULL").select("site_id", "currency")


def benchmark_dishes(classified_items: DataFrame, venues: DataFrame) -> DataFrame:
    """Compare each priced item with items of the same name at venues that use the same currency."""
    peer_key = ["currency", "item_name"]
    priced_items = classified_items.filter("sell_price > 0").join(
        _get_venue_currencies(venues), SITE_KEY
    )
    priced_items = store(
        priced_items.selectExpr(
            *ITEM_KEY,
            "currency",
            "CAST(sell_price AS double) AS price",
            "gp_pct",
            "menu_class",
        ),
        "listings",
    )
    unpivoted = priced_items.selectExpr(
        *peer_key, "stack(2, 'price', price, 'margin', gp_pct) AS (measure, value)"
    )
    medians = aggregate(
        distinct_value_positions(unpivoted, [*peer_key, "measure"], "value"),
        peer_key,
        peer_median_price=exact_median("IF(measure = 'price', value, NULL)"),
        peer_median_gp_pct=exact_median("IF(measure = 'margin', value, NULL)"),
    )
    peer_stats = aggregate(
        priced_items,
        peer_key,
        peer_count="count(1)",
        peer_star_share="avg(IF(menu_class = 'Star', 1, 0))",
    )
    return skew_safe_join(
        priced_items,
        peer_stats.filter("peer_count > 1").join(medians, peer_key),
        peer_key,
        "inner",
    ).selectExpr(
        *ITEM_KEY,
        "currency",
        "peer_count",
        "peer_median_price",
        "peer_median_gp_pct",
        "price / peer_median_price AS price_index",
        "peer_star_share",
    )


def rank_venues(site_totals: DataFrame, venues: DataFrame) -> DataFrame:
    """Rank venues with revenue by margin after waste within their type, and compute the shortfall to its median."""
    active_venues = venues.join(
        site_totals.filter("total_revenue > 0"), SITE_KEY
    ).selectExpr(
        "site_id",
        "venue_type",
        "coalesce(concat('type ', venue_type), 'untyped') AS peer_group",
        "avg_gp_pct_after_waste AS margin",
        f"{ratio('total_waste_cost', 'total_revenue')} AS waste_rate",
        "total_revenue",
    )
    active_venues = store(active_venues, "trading-venues")
    margin_positions = distinct_value_positions(active_venues, ["peer_group"], "margin")
    ranks = margin_positions.selectExpr(
        "peer_group", "margin", "group_weight - weight_before - weight + 1 AS peer_rank"
    )
    peer_stats = aggregate(
        margin_positions,
        ["peer_group"],
        peer_count="max(group_weight)",
        peer_median_margin=exact_median("margin"),
    )
    group_sizes = aggregate(active_venues, ["peer_group"], row_count="count(1)")
    ranked = skew_safe_join(
        skew_safe_join(active_venues, ranks, ["peer_group", "margin"]),
        peer_stats,
        ["peer_group"],
        row_counts=group_sizes,
    )
    return ranked.selectExpr(
        "site_id",
        "venue_type",
        "margin",
        "waste_rate",
        "peer_count",
        "peer_rank",
        "peer_median_margin",
        "greatest((peer_median_margin - margin) * total_revenue, 0) AS shortfall",
    )


def compute_price_quantiles(priced_sales: DataFrame, venues: DataFrame) -> DataFrame:
    """Compute quantiles of charged prices per currency and category, and the threshold for suspicious prices.

    Prices have low cardinality, so pre-aggregating to a count per price shrinks the data by orders of magnitude. The
    counts are joined to venues instead of the sales lines and give exact nearest-rank quantiles without a sketch.
    """
    group_keys = ["currency", "category"]
    price_counts = aggregate(
        priced_sales.filter("price > 0"),
        ["site_id", "category", "price"],
        lines="count(1)",
    )
    normalized = normalize_categories(
        price_counts.join(_get_venue_currencies(venues), SITE_KEY)
    )
    quantiles = aggregate(
        distinct_value_positions(normalized, group_keys, "price", weight="lines"),
        group_keys,
        line_count="max(group_weight)",
        **exact_quantiles("price", PRICE_QUANTILES),
    )
    return with_columns(quantiles, suspicious_above=f"{SUSPICIOUS_PRICE_FACTOR} * p99")
