"""Sales metrics per employee. No timesheets are exported, so hours are estimated in one of two ways."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import ratio, total
from menuledger.functions.sql import literal
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    with_row_number,
)
from menuledger.settings import DEFAULTS, Settings

EMPLOYEE_KEYS = ["site_id", "staff_id"]

# Attendance-based rates assume every employee works this share of trading days, in shifts of this length.
ATTENDANCE_RATE = 0.6
SHIFT_HOURS = 8


def staff_totals(staff_agg: DataFrame, menu: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate lines, units, revenue and profit per employee. Dishes not on the menu are counted but valued at 0."""
    staff_sales = staff_agg.filter("staff_id IS NOT NULL AND line_count > 0")
    totals = aggregate(
        staff_sales.join(
            menu.select(*ITEM_KEY, "sell_price", "gp_per_unit"), ITEM_KEY, "left"
        ),
        EMPLOYEE_KEYS,
        orders_handled="sum(line_count)",
        units_sold="sum(units_sold)",
        revenue=total("units_sold * sell_price"),
        gp=total("units_sold * gp_per_unit"),
    )
    return roster.select(*EMPLOYEE_KEYS, "staff_name", "staff_role").join(
        totals, EMPLOYEE_KEYS, "right"
    )


def _with_hourly_rates(totals: DataFrame, hours_col: str) -> DataFrame:
    return with_columns(
        totals,
        revenue_per_hour=f"revenue / {hours_col}",
        gp_per_hour=f"gp / {hours_col}",
    )


def staff_performance(
    totals: DataFrame, roster: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank employees by profit per hour, allocating roster hours in proportion to the lines each handled."""
    roster_hours = aggregate(
        roster,
        SITE_KEY,
        roster_hours=f"CAST({literal(settings.hours_per_employee)} * count(1) AS double)",
    )
    totals_with_hours = with_columns(
        totals.join(roster_hours, SITE_KEY),
        est_hours="roster_hours * orders_handled / sum(orders_handled) OVER (PARTITION BY site_id)",
    )
    # Within a venue, profit per line gives the same ordering as profit per hour and keeps ties exact.
    order_by = f"{ratio('gp', 'orders_handled')} DESC, staff_id"
    return with_row_number(
        _with_hourly_rates(totals_with_hours.drop("roster_hours"), "est_hours"),
        SITE_KEY,
        order_by,
    )


def hourly_rates_by_attendance(totals: DataFrame, day_agg: DataFrame) -> DataFrame:
    """Compute hourly revenue and profit by staff name, assuming everyone at a venue works the same hours."""
    totals_by_name = aggregate(
        totals.filter("staff_name IS NOT NULL"),
        ["site_id", "staff_name"],
        orders_handled="sum(orders_handled)",
        units_sold="sum(units_sold)",
        revenue=total("revenue"),
        gp=total("gp"),
    )
    hours = aggregate(
        day_agg,
        SITE_KEY,
        assumed_hours=f"CAST({ATTENDANCE_RATE} * {SHIFT_HOURS} * count(sale_date) AS double)",
    )
    return _with_hourly_rates(totals_by_name.join(hours, SITE_KEY), "assumed_hours")
