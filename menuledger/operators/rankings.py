"""Top-k rankings for venue reports. Ties are broken by item name, so a ranking never exceeds k rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import cast_money, ratio
from menuledger.operators.frames import SITE_KEY, with_columns, top_k

DEFAULT_TOP_K = 10


def get_top_profit_items(items: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` items by gross profit for each venue."""
    return top_k(items, SITE_KEY, "gross_profit DESC, item_name", k)


def get_top_items_per_class(items: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` items by gross profit for each venue and menu class."""
    return top_k(items, ["site_id", "menu_class"], "gross_profit DESC, item_name", k)


def get_top_waste_items(items: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each venue's top ``k`` benchmarked items by waste cost, with their combined share of its waste cost."""
    top_items = with_columns(
        top_k(items, SITE_KEY, "waste_cost DESC, item_name", k),
        top_waste_cost=cast_money("sum(waste_cost) OVER (PARTITION BY site_id)"),
    )
    return with_columns(
        top_items, top_waste_share=ratio("top_waste_cost", "site_waste_cost")
    )
