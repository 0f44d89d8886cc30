"""Match item names in sales and waste data to the menu, and report unmatched items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import safe_ratio
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    enable_shuffle_reuse,
    top_k,
)
from menuledger.operators.skew import skew_safe_join, with_group_position
from menuledger.workspace import store


def with_menu_flag(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Add an ``on_menu`` flag to a DataFrame with one row per venue and item name."""
    joined = items.join(menu.selectExpr(*ITEM_KEY, "TRUE AS on_menu"), ITEM_KEY, "left")
    return with_columns(joined, on_menu="on_menu IS NOT NULL")


def item_ids(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Assign an ``item_id`` to every name in the menu or sales. Unmatched names follow menu items, by first sale.

    The number of misspelled names grows with sales volume, so IDs are assigned by range instead of in a single window.
    """
    sold_items = aggregate(
        sales, ITEM_KEY, line_count="count(1)", first_line_id="min(line_id)"
    )
    all_items = sold_items.join(
        menu.select(*ITEM_KEY, "item_id"), ITEM_KEY, "full"
    ).selectExpr(
        *ITEM_KEY,
        "line_count",
        "item_id IS NOT NULL AS on_menu",
        "coalesce(item_id, first_line_id) AS first_seen",
    )
    ranked = with_group_position(
        all_items, SITE_KEY, ["NOT on_menu", "first_seen", "item_name"]
    )
    return ranked.selectExpr(
        *ITEM_KEY, "weight_before + 1 AS item_id", "on_menu", "line_count"
    )


def resolve_sales_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Add ``item_id`` and ``on_menu`` to every sales line without dropping or duplicating rows."""
    id_lookup = store(
        item_ids(sales, menu).withColumnRenamed("line_count", "row_count"), "item-ids"
    )
    return skew_safe_join(
        sales, id_lookup.drop("row_count"), ITEM_KEY, row_counts=id_lookup
    )


def find_orphan_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return sold items that are missing from the menu, with their temporary IDs and line counts."""
    return item_ids(sales, menu).filter("NOT on_menu").drop("on_menu")


def find_unmatched_sales(
    sales_by_item: DataFrame, menu: DataFrame, k: int = 10
) -> DataFrame:
    """Return each venue's ``k`` most frequent unmatched item names, with totals over all its unmatched names."""
    flagged = enable_shuffle_reuse(
        with_menu_flag(
            sales_by_item.filter("line_count > 0").select(*ITEM_KEY, "line_count"), menu
        )
    )
    totals = aggregate(
        flagged,
        SITE_KEY,
        site_unmatched_lines="sum(IF(on_menu, 0, line_count))",
        site_unmatched_names="count_if(NOT on_menu)",
        site_unmatched_share=safe_ratio(
            "sum(IF(on_menu, 0, line_count))", "sum(line_count)"
        ),
    )
    top_unmatched = top_k(
        flagged.filter("NOT on_menu"), SITE_KEY, "line_count DESC, item_name", k
    )
    return top_unmatched.select(*ITEM_KEY, "ordinal", "line_count").join(
        totals, SITE_KEY
    )


def find_unmatched_waste(waste_by_item: DataFrame, menu: DataFrame) -> DataFrame:
    """Return unmatched waste items, which cannot be costed, with their share of each venue's waste records."""
    flagged = store(with_menu_flag(waste_by_item, menu), "wasted-names")
    totals = aggregate(
        flagged,
        SITE_KEY,
        row_count="count_if(NOT on_menu)",
        site_records="sum(record_count)",
        site_unmatched="sum(IF(on_menu, 0, record_count))",
    )
    return skew_safe_join(
        flagged.filter("NOT on_menu"), totals, SITE_KEY, row_counts=totals
    ).selectExpr(
        *ITEM_KEY,
        "record_count",
        "waste_qty",
        "record_count / site_records AS record_share",
        "site_unmatched / site_records AS site_unmatched_share",
    )


def find_unsold_items(performance: DataFrame) -> DataFrame:
    """Return menu items with zero units sold, with the unsold share of the venue's menu."""
    with_share = with_columns(
        performance,
        site_unsold_share="avg(IF(units_sold = 0, 1, 0)) OVER (PARTITION BY site_id)",
    )
    return with_share.filter("units_sold = 0").select(
        *ITEM_KEY, "category", "sell_price", "site_unsold_share"
    )
