"""Parse raw menu, sales and waste exports into typed tables.

The ``parse_`` functions keep every row and mark the invalid ones, so that loading, quality gates and reporting
all use the same parsing logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.categories import standardise_category
from menuledger.functions.numbers import (
    cast_money,
    narrow_amount,
    parse_amount,
    parse_count,
    parse_money,
    ratio,
)
from menuledger.functions.sql import first_matching_label
from menuledger.functions.text import clean_name
from menuledger.functions.times import parse_time
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from menuledger.operators.skew import skew_safe_join

GP_PER_UNIT = "bround(sell_price - cost_per_unit, 2)"

MENU_DROP_REASONS = {
    "unreadable_price": "exact_price IS NULL",
    "unreadable_cost": "exact_cost IS NULL",
    "blank_name": "item_name = ''",
}
SALES_DROP_REASONS = {"bad_time": "order_time IS NULL", "bad_qty": "qty <= 0"}
IS_SALE = "(order_time IS NOT NULL AND qty > 0)"


def normalize_categories(df: DataFrame) -> DataFrame:
    """Replace ``category`` with its standard form and add ``match_type``, which records how it was matched."""
    category_match = standardise_category(F.expr(clean_name("category")))
    return df.withColumns(
        {
            "category": category_match["category"],
            "match_type": category_match["match_type"],
        }
    )


def parse_dishes(raw_df: DataFrame) -> DataFrame:
    """Parse each row's name, category, price and cost. ``exact_price`` and ``exact_cost`` keep full precision."""
    typed_df = with_columns_no_pushdown(
        raw_df,
        item_name=clean_name("item_name"),
        exact_price=parse_money("sell_price"),
        exact_cost=parse_money("cost_per_unit"),
    )
    return with_columns(
        normalize_categories(typed_df),
        sell_price=narrow_amount("exact_price"),
        cost_per_unit=narrow_amount("exact_cost"),
    )


def parse_menu(raw_menu_df: DataFrame) -> DataFrame:
    """Parse every menu row and add a ``drop_reason``, which is null for valid rows."""
    return with_columns(
        parse_dishes(raw_menu_df), drop_reason=first_matching_label(MENU_DROP_REASONS)
    )


def flag_duplicate_names(parsed_menu_df: DataFrame) -> DataFrame:
    """Set ``drop_reason`` to 'repeated_name' on all valid rows except the first for each venue and name."""
    first_row_ids_df = aggregate(
        parsed_menu_df.filter("drop_reason IS NULL"),
        ITEM_KEY,
        first_row_id="min(menu_row_id)",
    )
    drop_reason_expr = (
        "coalesce(drop_reason, IF(menu_row_id > first_row_id, 'repeated_name', NULL))"
    )
    return with_columns(
        skew_safe_join(parsed_menu_df, first_row_ids_df, ITEM_KEY),
        drop_reason=drop_reason_expr,
    ).drop("first_row_id")


def with_unit_economics(menu_df: DataFrame) -> DataFrame:
    """Add profit per unit, rounded to the cent, and margin and cost as fractions of the price."""
    return with_columns(
        menu_df,
        gp_per_unit=GP_PER_UNIT,
        gp_pct=ratio(GP_PER_UNIT, "sell_price"),
        cost_pct=ratio("cost_per_unit", "sell_price"),
    )


def build_exact_menu_items(parsed_menu_df: DataFrame) -> DataFrame:
    """Deduplicate the menu by venue and name, keeping the first valid row, and assign item IDs in file order."""
    deduplicated_df = aggregate(
        parsed_menu_df.filter("drop_reason IS NULL"),
        ITEM_KEY,
        first_row_id="min(menu_row_id)",
        category="min_by(category, menu_row_id)",
        sell_price="min_by(exact_price, menu_row_id)",
        cost_per_unit="min_by(exact_cost, menu_row_id)",
    )
    item_id_expr = "CAST(row_number() OVER (PARTITION BY site_id ORDER BY first_row_id) AS bigint) AS item_id"
    return with_unit_economics(
        deduplicated_df.selectExpr(
            *ITEM_KEY, item_id_expr, "category", "sell_price", "cost_per_unit"
        )
    )


def build_menu_items(parsed_menu_df: DataFrame) -> DataFrame:
    """Return :func:`build_exact_menu_items` with price and cost cast to a narrower type for aggregation.

    Profit and margins are computed at full precision before the cast.
    """
    return with_columns(
        build_exact_menu_items(parsed_menu_df),
        **{name: narrow_amount(name) for name in ("sell_price", "cost_per_unit")},
    )


def count_menu_rows_by_name(parsed_menu_df: DataFrame) -> DataFrame:
    """Count menu rows per venue and name: total, valid, uncategorized and dropped for each reason."""
    return aggregate(
        parsed_menu_df,
        ITEM_KEY,
        raw_rows="count(1)",
        usable_rows="count_if(drop_reason IS NULL)",
        uncategorized_rows="count_if(category = 'Uncategorized')",
        **{
            reason: f"count_if(drop_reason = '{reason}')"
            for reason in MENU_DROP_REASONS
        },
    )


def build_menu_load_report(parsed_menu_df: DataFrame) -> DataFrame:
    """Count each venue's raw menu rows, loaded items and rows dropped for each reason."""
    return aggregate(
        count_menu_rows_by_name(parsed_menu_df),
        SITE_KEY,
        raw_rows="sum(raw_rows)",
        loaded_items="count_if(usable_rows > 0)",
        **{reason: f"sum({reason})" for reason in MENU_DROP_REASONS},
        repeated_name="sum(greatest(usable_rows - 1, 0))",
    )


def find_duplicate_items(parsed_menu_df: DataFrame) -> DataFrame:
    """Return the names with more than one valid row on a venue's menu, along with their price range."""
    return aggregate(
        parsed_menu_df.filter("drop_reason IS NULL"),
        ITEM_KEY,
        row_count="count(1)",
        first_row_id="min(menu_row_id)",
        min_price="min(sell_price)",
        max_price="max(sell_price)",
    ).filter("row_count > 1")


def parse_lines(order_lines: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse each order line's ``order_time`` (null if invalid) and integer ``qty`` (0 if invalid), and clean its name."""
    typed_df = with_columns_no_pushdown(
        order_lines,
        order_time=parse_time("order_datetime", day_first),
        qty=f"coalesce({parse_count('qty', 'bigint')}, 0)",
    )
    return with_columns(typed_df, item_name=clean_name("item_name"))


def count_lines_by_name(order_lines: DataFrame) -> DataFrame:
    """Compute ``row_count`` per venue and cleaned name, to detect skewed join keys without parsing the lines."""
    return aggregate(
        with_columns(order_lines, item_name=clean_name("item_name")),
        ITEM_KEY,
        row_count="count(1)",
    )


def filter_valid_sales(parsed_lines_df: DataFrame) -> DataFrame:
    """Keep the parsed order lines that have a valid timestamp and a quantity of at least one."""
    return parsed_lines_df.filter(IS_SALE)


def build_sales_load_report(parsed_lines_df: DataFrame) -> DataFrame:
    """Count each venue's raw, loaded and dropped order lines. A bad timestamp takes precedence over a bad quantity."""
    return aggregate(
        with_columns(
            parsed_lines_df, drop_reason=first_matching_label(SALES_DROP_REASONS)
        ),
        SITE_KEY,
        raw_lines="count(1)",
        loaded_lines="count_if(drop_reason IS NULL)",
        **{
            f"{reason}_lines": f"count_if(drop_reason = '{reason}')"
            for reason in SALES_DROP_REASONS
        },
    )


def parse_waste(raw_waste_df: DataFrame) -> DataFrame:
    """Clean each waste record's name and parse its quantity (0 if invalid). Fractional and negative values are kept."""
    return with_columns(
        raw_waste_df,
        item_name=clean_name("item_name"),
        waste_qty=f"coalesce({parse_amount('waste_qty')}, 0BD)",
    )


def compute_waste_costs(parsed_waste_df: DataFrame, menu_df: DataFrame) -> DataFrame:
    """Inner join waste records to the menu and compute ``waste_cost`` from each item's unit cost."""
    matched_df = skew_safe_join(
        parsed_waste_df,
        menu_df.select(*ITEM_KEY, "item_id", "cost_per_unit"),
        ITEM_KEY,
        "inner",
    )
    return matched_df.selectExpr(
        "waste_id",
        *ITEM_KEY,
        "item_id",
        "waste_qty",
        f"{cast_money('waste_qty * cost_per_unit')} AS waste_cost",
    )
