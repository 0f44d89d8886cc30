"""Venue sales by month, weekday and time of day.

Waste has no time of sale, so each dish's waste cost is allocated evenly across its units sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.numbers import cast_money, ratio, total
from menuledger.functions.times import (
    DAYPART_ENDS,
    WEEKDAYS,
    day_name,
    month_label,
    whole_days_between,
)
from menuledger.operators.frames import (
    ITEM_KEY,
    SITE_KEY,
    aggregate,
    with_columns,
    union_all,
)
from menuledger.operators.skew import skew_safe_join
from menuledger.workspace import store

MEASURES = ("revenue", "gp_after_waste", "line_count")


def dish_rates(menu: DataFrame, waste_agg: DataFrame) -> DataFrame:
    """Return each dish's price, profit per unit and total waste cost, used to value its sales."""
    return menu.join(waste_agg, ITEM_KEY, "left").selectExpr(
        *ITEM_KEY,
        "sell_price",
        "gp_per_unit",
        f"{cast_money('coalesce(waste_qty * cost_per_unit, 0)')} AS waste_cost",
    )


def with_line_revenue(
    sales: DataFrame, name_agg: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add revenue and profit after waste to each sale. Dishes not on the menu are valued at 0."""
    unit_values = (
        name_agg.filter("line_count > 0")
        .join(rates, ITEM_KEY, "left")
        .selectExpr(
            *ITEM_KEY,
            "line_count AS row_count",
            "CAST(sell_price AS double) AS unit_price",
            f"{ratio(cast_money('units_sold * gp_per_unit') + ' - waste_cost', 'units_sold')} AS unit_gp",
        )
    )
    unit_values = store(unit_values, "unit-values")
    return with_columns(
        skew_safe_join(
            sales, unit_values.drop("row_count"), ITEM_KEY, row_counts=unit_values
        ),
        line_revenue="coalesce(qty * unit_price, 0)",
        line_gp_after_waste="coalesce(qty * unit_gp, 0)",
    ).drop("unit_price", "unit_gp")


def _takings(
    dish_period_agg: DataFrame, rates: DataFrame, *period_cols: str
) -> DataFrame:
    """Roll up an aggregate by dish and period into sales measures per venue and period."""
    dish_sales = with_columns(
        dish_period_agg.filter("line_count > 0"),
        share_of_dish="units_sold / sum(units_sold) OVER (PARTITION BY site_id, item_name)",
    )
    allocated_waste = (
        "CAST(sum(coalesce(waste_to_spread * share_of_dish, 0)) AS decimal(30,8))"
    )
    return aggregate(
        dish_sales.join(
            with_columns(rates, waste_to_spread="CAST(waste_cost AS double)"),
            ITEM_KEY,
            "left",
        ),
        ["site_id", *period_cols],
        revenue=total("units_sold * sell_price"),
        gp_after_waste=f"{total('units_sold * gp_per_unit')} - {allocated_waste}",
        line_count="sum(line_count)",
        has_clock_times="bool_or(has_clock_times)",
    )


def sales_by_month(month_agg: DataFrame, rates: DataFrame) -> DataFrame:
    """Return revenue, profit after waste and line count per venue and calendar month."""
    monthly_sales = _takings(month_agg, rates, "month")
    return monthly_sales.selectExpr(
        "site_id", f"{month_label('month')} AS year_month", *MEASURES
    )


def sales_by_weekday(weekday_agg: DataFrame, rates: DataFrame) -> DataFrame:
    """Return revenue, profit after waste and line count per venue and day of the week."""
    weekday_sales = _takings(weekday_agg, rates, "day_no")
    return weekday_sales.selectExpr(
        "site_id", f"{day_name('day_no')} AS day_of_week", "day_no", *MEASURES
    )


def sales_by_daypart(daypart_agg: DataFrame, rates: DataFrame) -> DataFrame:
    """Return revenue, profit after waste and line count per daypart, for venues that record the time of sale."""
    daypart_sales = _takings(daypart_agg, rates, "daypart")
    timed_sales = with_columns(
        daypart_sales, is_timed="bool_or(has_clock_times) OVER (PARTITION BY site_id)"
    ).filter("is_timed")
    return timed_sales.select("site_id", "daypart", *MEASURES)


def _best_and_worst_periods(
    revenue_cols: dict[str, str], period: str
) -> dict[str, str]:
    """Build expressions naming the highest- and lowest-revenue periods with sales. Ties go to the one listed first."""
    column_list = ", ".join(revenue_cols.values())

    def build_label_expr(sql_func: str) -> str:
        branches = " ".join(
            f"WHEN {column} THEN '{name}'" for name, column in revenue_cols.items()
        )
        return f"CASE {sql_func}({column_list}) {branches} END"

    return {
        f"strongest_{period}": build_label_expr("greatest"),
        f"weakest_{period}": build_label_expr("least"),
    }


def trading_peaks(weekday_daypart_agg: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each venue's best and worst weekday and daypart by revenue, and its Friday and Saturday revenue share."""
    return _compute_peaks(_takings(weekday_daypart_agg, rates, "day_no", "daypart"))


def trading_peaks_from_summaries(
    weekday_sales: DataFrame, daypart_sales: DataFrame
) -> DataFrame:
    """Compute :func:`trading_peaks` from existing :func:`sales_by_weekday` and :func:`sales_by_daypart` results."""
    return _compute_peaks(
        union_all([weekday_sales, with_columns(daypart_sales, has_clock_times="TRUE")])
    )


def _compute_peaks(period_sales: DataFrame) -> DataFrame:
    weekday_cols = {name: f"day_{i}" for i, name in enumerate(WEEKDAYS, 1)}
    daypart_cols = {name: f"part_{i}" for i, name in enumerate(sorted(DAYPART_ENDS))}
    pivoted = aggregate(
        period_sales,
        SITE_KEY,
        fri_sat_share=ratio(
            total("IF(day_no IN (5, 6), revenue, 0)"),
            total("IF(day_no > 0, revenue, 0)"),
        ),
        **{
            column: f"sum(IF({day_name('day_no')} = '{name}', revenue, NULL))"
            for name, column in weekday_cols.items()
        },
        **{
            column: f"IF(bool_or(has_clock_times), sum(IF(daypart = '{name}', revenue, NULL)), NULL)"
            for name, column in daypart_cols.items()
        },
    )
    peak_exprs = {
        **_best_and_worst_periods(weekday_cols, "day"),
        **_best_and_worst_periods(daypart_cols, "daypart"),
    }
    return with_columns(pivoted, **peak_exprs).select(
        "site_id", *peak_exprs, "fri_sat_share"
    )


def date_coverage(day_agg: DataFrame) -> DataFrame:
    """Return each venue's sales date range, its longest gap in days, and whether times of day are recorded."""
    days_with_gaps = with_columns(
        day_agg,
        gap_days="datediff(sale_date, lag(sale_date) OVER (PARTITION BY site_id ORDER BY sale_date)) - 1",
    )
    return aggregate(
        days_with_gaps,
        SITE_KEY,
        has_datetime="count(sale_date) > 0",
        first_time="min(first_time)",
        last_time="max(last_time)",
        days_covered="count(sale_date)",
        span_days=whole_days_between("min(first_time)", "max(last_time)"),
        has_gaps="coalesce(max(gap_days), 0) > 0",
        longest_gap_days="CAST(coalesce(max(gap_days), 0) AS bigint)",
        date_only="count(sale_date) > 0 AND NOT bool_or(has_clock_times)",
    )
