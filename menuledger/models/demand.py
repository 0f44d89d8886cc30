"""Forecast daily units sold per venue so that kitchens can avoid overproduction.

The forecast is the venue's recent level multiplied by a day-of-week seasonal factor. Each venue's factors are shrunk
towards the factors pooled across all venues, more strongly for venues with fewer weeks of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuledger.functions.numbers import cast_money, total
from menuledger.functions.times import day_number
from menuledger.operators.frames import (
    SITE_KEY,
    aggregate,
    with_columns,
    with_row_number,
)
from menuledger.workspace import store

HORIZON_DAYS = 14
MIN_TRADING_DAYS = 56
# Half-life, in trading days, of the exponential weights used to estimate the level.
LEVEL_HALF_LIFE = 42
# Weight of the pooled day-of-week prior, in equivalent weeks of the venue's own history.
POOLED_PRIOR_WEEKS = 20
# A longer gap between consecutive trading days starts a new trading run.
MAX_GAP_DAYS = 31


def _deterministic_sum(expr: str) -> str:
    """Build SQL that sums doubles as decimals so that the result does not depend on partition order."""
    return f"CAST({total(cast_money(expr))} AS double)"


def aggregate_daily_units(daily_sales: DataFrame) -> DataFrame:
    """Return units sold per venue and trading day. ``days_back`` is 1 for the venue's latest trading day."""
    days = daily_sales.filter("sale_date IS NOT NULL").selectExpr(
        "site_id", "sale_date", "units_sold AS units"
    )
    return with_columns(
        with_row_number(days, SITE_KEY, "sale_date DESC", "days_back"),
        days_traded="count(1) OVER (PARTITION BY site_id)",
    )


def forecast(history: DataFrame, target_dates: DataFrame) -> DataFrame:
    """Add ``forecast_units`` and ``baseline_units`` (the historical mean) to each venue and date in ``target_dates``."""
    days = with_columns(
        history,
        day_no=day_number("sale_date"),
        mean_units="sum(units) OVER (PARTITION BY site_id) / count(1) OVER (PARTITION BY site_id)",
        recency=f"pow(0.5, days_back / {LEVEL_HALF_LIFE})",
    )
    weekday_stats = aggregate(
        days,
        ["site_id", "day_no"],
        weeks="count(1)",
        baseline_units="max(mean_units)",
        relative_units=_deterministic_sum("units / mean_units"),
        recent_days=_deterministic_sum("recency"),
        recent_units=_deterministic_sum("recency * units"),
    )
    weekday_stats = store(weekday_stats, "weekday-demand")
    # Small enough to broadcast: one row per day of the week.
    pooled_factors = F.broadcast(
        aggregate(
            weekday_stats,
            ["day_no"],
            estate_factor=f"{_deterministic_sum('relative_units')} / sum(weeks)",
        )
    )
    smoothed_factors = with_columns(
        weekday_stats.join(pooled_factors, "day_no"),
        factor=f"(relative_units + {POOLED_PRIOR_WEEKS} * estate_factor) / (weeks + {POOLED_PRIOR_WEEKS})",
    )
    venue_params = aggregate(
        smoothed_factors,
        SITE_KEY,
        baseline_units="max(baseline_units)",
        level=f"try_divide({_deterministic_sum('recent_units')}, {_deterministic_sum('recent_days * factor')})",
        factors="map_from_entries(collect_list(struct(day_no, factor)))",
    )
    targets = (
        with_columns(target_dates, day_no=day_number("sale_date"))
        .join(venue_params, SITE_KEY)
        .join(pooled_factors, "day_no", "left")
    )
    forecast_expr = "coalesce(level, baseline_units) * coalesce(try_element_at(factors, day_no), estate_factor, 1)"
    return targets.selectExpr(
        *target_dates.columns, "baseline_units", f"{forecast_expr} AS forecast_units"
    )


def _filter_main_runs(daily_sales: DataFrame) -> DataFrame:
    """Split each venue's days into trading runs (``run_no``) and keep runs with at least half the days of the longest.

    This drops dates caused by clock resets, which form short, isolated runs.
    """
    date_window = "OVER (PARTITION BY site_id ORDER BY sale_date)"
    with_gaps = with_columns(
        daily_sales.filter("sale_date IS NOT NULL"),
        pause=f"datediff(sale_date, lag(sale_date) {date_window})",
    )
    runs = with_columns(
        with_gaps, run_no=f"count_if(pause > {MAX_GAP_DAYS}) {date_window}"
    )
    with_lengths = with_columns(
        runs, run_days="count(1) OVER (PARTITION BY site_id, run_no)"
    )
    return with_columns(
        with_lengths, longest="max(run_days) OVER (PARTITION BY site_id)"
    ).filter("2 * run_days >= longest")


def _build_future_dates(main_run_days: DataFrame, horizon: int) -> DataFrame:
    """Generate the dates after each venue's last main run, with that weekday's opening rate during the run."""
    runs = aggregate(
        with_columns(main_run_days, day_no=day_number("sale_date")),
        ["site_id", "run_no"],
        first_day="min(sale_date)",
        last_day="max(sale_date)",
        openings=f"array({', '.join(f'count_if(day_no = {weekday})' for weekday in range(1, 8))})",
    )
    last_runs = aggregate(
        runs, SITE_KEY, run="max_by(struct(first_day, last_day, openings), run_no)"
    )
    future_dates = with_columns(
        with_columns(last_runs, days=f"explode(sequence(1, {horizon}))"),
        sale_date="date_add(run.last_day, days)",
    )
    weekday_count_expr = "datediff(sale_date, run.first_day) DIV 7 - (days - 1) DIV 7"
    open_rate_expr = f"coalesce(try_divide(run.openings[{day_number('sale_date')} - 1], {weekday_count_expr}), 1)"
    return future_dates.selectExpr(
        "site_id", "sale_date", f"{open_rate_expr} AS open_chance"
    )


def forecast_ahead(
    daily_sales: DataFrame,
    horizon: int = HORIZON_DAYS,
    min_days: int = MIN_TRADING_DAYS,
) -> DataFrame:
    """Forecast ``horizon`` calendar days past the last main run of each venue with at least ``min_days`` trading days.

    Days outside the main runs affect neither the forecast dates nor the level. ``forecast_units`` is weighted by the
    probability that the venue opens (``open_chance``), so it is 0 for weekdays on which the venue is always closed.
    """
    with_counts = with_columns(
        daily_sales, days_with_sales="count(sale_date) OVER (PARTITION BY site_id)"
    )
    eligible_sales = with_counts.filter(f"days_with_sales >= {min_days}").select(
        "site_id", "sale_date", "units_sold"
    )
    main_run_days = store(_filter_main_runs(eligible_sales), "trading-days")
    forecast_if_open = forecast(
        aggregate_daily_units(main_run_days),
        _build_future_dates(main_run_days, horizon),
    )
    return with_columns(forecast_if_open, forecast_units="open_chance * forecast_units")


def backtest(
    daily_sales: DataFrame,
    horizon: int = HORIZON_DAYS,
    min_days: int = MIN_TRADING_DAYS,
) -> DataFrame:
    """Hold out each eligible venue's last ``horizon`` trading days and return their forecasts alongside actuals."""
    days = store(
        aggregate_daily_units(daily_sales).filter(f"days_traded >= {min_days}"),
        "trading-days",
    )
    held_out = days.filter(f"days_back <= {horizon}").selectExpr(
        "site_id", "sale_date", "units AS actual_units"
    )
    return forecast(days.filter(f"days_back > {horizon}"), held_out)


def compute_backtest_errors(backtest_results: DataFrame) -> DataFrame:
    """Sum the absolute forecast and baseline errors per venue, with a grand total under a null ``site_id``."""
    errors = backtest_results.rollup("site_id").agg(
        F.expr("count(1) AS days"),
        *[
            F.expr(
                f"{_deterministic_sum(f'abs({method}_units - actual_units)')} AS {method}_error"
            )
            for method in ("forecast", "baseline")
        ],
    )
    return with_columns(
        errors, error_ratio="try_divide(forecast_error, baseline_error)"
    )
