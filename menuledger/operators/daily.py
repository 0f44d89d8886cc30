"""Daily revenue, waste and booked covers per venue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import cast_money, total
from menuledger.functions.times import calendar_date
from menuledger.operators.bookings import IS_LOST
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    union_all,
)

# Each day is compared with the same weekday over this many preceding weeks.
BASELINE_WEEKS = 8
_DAY_KEY = ["site_id", "business_date"]


def aggregate_daily_waste(parsed_waste: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the waste cost per menu item and ``business_date``. Undated records have a null date."""
    waste_qty_df = aggregate(
        parsed_waste, [*ITEM_KEY, "waste_date"], waste_qty="sum(waste_qty)"
    )
    return waste_qty_df.join(menu, ITEM_KEY).selectExpr(
        "site_id",
        "waste_date AS business_date",
        f"{cast_money('waste_qty * cost_per_unit')} AS waste_cost",
    )


def build_daily_summary(
    daily_item_sales: DataFrame, menu: DataFrame, waste: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return one row per venue and date that has sales, bookings or waste (from :func:`aggregate_daily_waste`).

    ``usual_revenue`` is the median revenue for the same weekday over the previous eight weeks, ignoring days without sales.
    """
    sales_df = with_columns(daily_item_sales, business_date="sale_date").join(
        menu, ITEM_KEY, "left"
    )
    covers_df = with_columns(
        bookings, business_date=calendar_date("booking_datetime"), lost=IS_LOST
    )
    combined_df = union_all(
        [
            sales_df.select(
                *_DAY_KEY, "line_count", "units_sold", "sell_price", "gp_per_unit"
            ),
            covers_df.select(*_DAY_KEY, "covers", "lost"),
            waste,
        ]
    )
    daily_df = aggregate(
        combined_df.filter("business_date IS NOT NULL"),
        _DAY_KEY,
        line_count="coalesce(sum(line_count), 0)",
        revenue=total("units_sold * sell_price"),
        gross_profit=total("units_sold * gp_per_unit"),
        waste_cost=total("waste_cost"),
        gp_after_waste=f"{total('units_sold * gp_per_unit')} - {total('waste_cost')}",
        kept_covers="coalesce(sum(IF(lost, 0, covers)), 0)",
        lost_covers="coalesce(sum(IF(lost, covers, 0)), 0)",
    )
    baseline_window = (
        "PARTITION BY site_id, weekday(business_date) ORDER BY unix_date(business_date)"
        f" RANGE BETWEEN {7 * BASELINE_WEEKS} PRECEDING AND 7 PRECEDING"
    )
    baseline_df = with_columns(
        daily_df,
        usual=f"sort_array(collect_list(IF(line_count > 0, revenue, NULL)) OVER ({baseline_window}))",
    )
    middle_values_sum = " + ".join(
        f"get(usual, shiftright(size(usual) - {offset}, 1))" for offset in (0, 1)
    )
    return with_columns(baseline_df, usual_revenue=f"({middle_values_sum}) / 2").drop(
        "usual"
    )


def summarize_undated_records(waste: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each venue's undated waste cost and booking count, which :func:`build_daily_summary` excludes."""
    undated_bookings_df = bookings.filter("booking_datetime IS NULL").selectExpr(
        "site_id", "1 AS booking"
    )
    combined_df = union_all(
        [waste.filter("business_date IS NULL"), undated_bookings_df]
    )
    return aggregate(
        combined_df,
        SITE_KEY,
        undated_waste_cost=total("waste_cost"),
        undated_bookings="count(booking)",
    )
