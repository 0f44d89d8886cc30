"""Menu engineering: classify items as Stars, Plowhorses, Puzzles or Dogs by volume and margin."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.quantiles import (
    exceeds_quantile,
    percentile_rank,
    reaches_quantile,
    rank_counts,
)
from menuledger.functions.sql import (
    first_matching_label,
    concat_matching_labels,
    literals,
)
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    enable_shuffle_reuse,
)
from menuledger.settings import DEFAULTS, Settings

MENU_CLASSES = ("Star", "Plowhorse", "Puzzle", "Dog")

# Menu size (exclusive upper bound) to cut-off quantile. Small menus use stricter cut-offs so few items rank as high.
SMALL_MENU_QUANTILES = {30: 0.7, 80: 0.6}

SLOW_SELLER_RANK = 0.3

# Tag name to (flag column, condition), in output order.
TAGS = {
    "Strategic Anchor": (
        "is_strategic_anchor",
        f"{exceeds_quantile('sell_price', '0.8')} AND {exceeds_quantile('gp_pct', '0.5')}",
    ),
    "Underpriced Driver": (
        "is_underpriced",
        "gp_vs_cat_pct_points > 3 AND is_high_volume",
    ),
    "Overpriced Risk": (
        "is_overpriced",
        f"NOT {reaches_quantile('units_sold', '0.3')} AND gp_vs_cat_pct_points < 1",
    ),
    "Premium Opportunity": (
        "is_premium_opportunity",
        f"gp_vs_cat_pct_points > 5 AND NOT {reaches_quantile('units_sold', '0.4')}",
    ),
    "High Waste Risk": (
        "is_high_waste",
        "waste_cost > 0.15 * greatest(gross_profit, 1)",
    ),
    "Top Waste Contributor": ("is_top_waste", exceeds_quantile("waste_cost", "0.8")),
}


def quadrant_expr(high_volume: str, high_margin: str) -> str:
    """Return a SQL expression for an item's menu class, given its high-volume and high-margin conditions."""
    conditions = {
        "Star": f"({high_volume}) AND ({high_margin})",
        "Plowhorse": high_volume,
        "Puzzle": high_margin,
    }
    return first_matching_label(conditions, otherwise="Dog")


def _get_tier_quantiles(large_menu_quantile: float) -> str:
    """Return a SQL array of cut-off quantiles, indexed by the menu's ``size_tier``."""
    return f"array({literals([*SMALL_MENU_QUANTILES.values(), large_menu_quantile])})"


def _cutoffs_expr(
    metric: str, large_menu_quantile: float, peers: str = "site_id"
) -> str:
    """Return a window expression for every tier's cut-off. Spark needs constant quantiles, so callers index by ``size_tier``."""
    return f"percentile({metric}, {_get_tier_quantiles(large_menu_quantile)}) OVER (PARTITION BY {peers})"


def classify(
    items_df: DataFrame, settings: Settings = DEFAULTS, peers: str = "site_id"
) -> DataFrame:
    """Add ``menu_class`` and its cut-offs to items that have ``units_sold`` and ``gp_pct``.

    Cut-offs are quantiles over the whole menu, including unsold items. A value equal to the cut-off counts as high.
    """
    stats_df = with_columns(
        items_df,
        **rank_counts("units_sold", peers),
        **rank_counts("gp_pct", peers),
        menu_size=f"count(1) OVER (PARTITION BY {peers})",
        volume_cutoffs=_cutoffs_expr("units_sold", settings.volume_quantile, peers),
        margin_cutoffs=_cutoffs_expr("gp_pct", settings.margin_quantile, peers),
        median_units=f"percentile(units_sold, 0.5) OVER (PARTITION BY {peers})",
        median_gp_pct=f"percentile(gp_pct, 0.5) OVER (PARTITION BY {peers})",
    )
    return with_columns(
        stats_df,
        size_tier=" + ".join(
            f"IF(menu_size < {size}, 0, 1)" for size in SMALL_MENU_QUANTILES
        ),
        cutoff_quantile=f"{_get_tier_quantiles(settings.volume_quantile)}[size_tier]",
        margin_quantile=f"{_get_tier_quantiles(settings.margin_quantile)}[size_tier]",
        volume_cutoff="volume_cutoffs[size_tier]",
        margin_cutoff="margin_cutoffs[size_tier]",
        is_high_volume=reaches_quantile("units_sold", "cutoff_quantile"),
        is_high_margin=reaches_quantile("gp_pct", "margin_quantile"),
        menu_class=quadrant_expr("is_high_volume", "is_high_margin"),
    ).drop("volume_cutoffs", "margin_cutoffs")


def with_tags(items_df: DataFrame) -> DataFrame:
    """Add a flag column per tag, and a ``tags`` column listing the matches, to classified and benchmarked items."""
    ranked_df = with_columns(
        items_df, **rank_counts("sell_price"), **rank_counts("waste_cost")
    )
    return with_columns(
        ranked_df,
        **dict(TAGS.values()),
        tags=concat_matching_labels({tag: TAGS[tag][0] for tag in TAGS}, ", "),
    )


def reclassify_after_waste(
    classified_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reclassify items by their margin after waste, and report the direction of change in ``shift``."""
    cutoffs = _cutoffs_expr("gp_pct_after_waste", settings.margin_quantile)
    stats_df = with_columns(
        with_columns(
            classified_df, cutoffs=cutoffs, **rank_counts("gp_pct_after_waste")
        ),
        margin_cutoff_after_waste="cutoffs[size_tier]",
        stays_high=reaches_quantile("gp_pct_after_waste", "margin_quantile"),
    )
    shift_expr = first_matching_label(
        {"same": "is_high_margin = stays_high", "down": "is_high_margin"},
        otherwise="up",
    )
    return stats_df.selectExpr(
        *ITEM_KEY,
        "gp_pct_after_waste",
        "margin_cutoff_after_waste",
        "menu_class",
        f"{quadrant_expr('is_high_volume', 'stays_high')} AS class_after_waste",
        f"{shift_expr} AS shift",
    )


def classify_by_rank(performance: DataFrame) -> DataFrame:
    """Classify sold items by percentile rank, as an alternative to quantile cut-offs."""
    sold_df = with_columns(
        performance.filter("units_sold > 0"),
        margin_pct="IF(sell_price > 0, bround(100 * (sell_price - cost_per_unit) / sell_price, 1), 0)",
    )
    ranked_df = with_columns(
        sold_df,
        volume_rank=percentile_rank("units_sold"),
        margin_rank=percentile_rank("margin_pct"),
    )
    return with_columns(
        ranked_df,
        quadrant=quadrant_expr("volume_rank >= 0.5", "margin_rank >= 0.5"),
        slow_seller=f"volume_rank < {SLOW_SELLER_RANK}",
    )


def classify_by_quarter(
    quarterly_sales: DataFrame, menu: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify every menu item for each quarter in which its venue had sales, and add the previous quarter's class."""
    sold_df = enable_shuffle_reuse(
        quarterly_sales.filter("line_count > 0").select(
            *ITEM_KEY, "quarter", "units_sold"
        )
    )
    venue_quarters_df = aggregate(sold_df, SITE_KEY, quarters="collect_set(quarter)")
    item_quarters_df = menu.join(venue_quarters_df, SITE_KEY).selectExpr(
        *ITEM_KEY, "gp_pct", "explode(quarters) AS quarter"
    )
    items_df = item_quarters_df.join(sold_df, [*ITEM_KEY, "quarter"], "left").fillna(
        {"units_sold": 0}
    )
    item_window = "OVER (PARTITION BY site_id, item_name ORDER BY quarter)"
    classified_df = with_columns(
        classify(items_df, settings, peers="site_id, quarter"),
        previous_class=f"IF(lag(quarter) {item_window} = add_months(quarter, -3), lag(menu_class) {item_window}, NULL)",
    )
    return classified_df.selectExpr(
        *ITEM_KEY,
        "format_string('%04d-Q%d', year(quarter), quarter(quarter)) AS year_quarter",
        "units_sold",
        "menu_class",
        "previous_class",
        "coalesce(previous_class <> menu_class, FALSE) AS migrated",
    )
