"""Estimate the price elasticity of demand for each course from historical price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.text import clean_name
from menuledger.functions.times import month_start
from menuledger.operators.derived_menus import DISH
from menuledger.operators.frames import aggregate, with_columns
from menuledger.operators.loading import normalize_categories

PLAUSIBLE_RANGE = (-2, -0.1)
# Prices are treated as constant if the sum of squared log-price deviations is below this threshold.
MIN_PRICE_VARIATION = 1e-9


def fit_elasticities(priced_sales: DataFrame) -> DataFrame:
    """Regress log monthly units on log price for each course, with dish fixed effects.

    Using only within-dish variation avoids mistaking expensive dishes that are simply less popular for price effects.
    """
    lines = with_columns(
        priced_sales.filter("qty > 0 AND price > 0"),
        item_name=clean_name("item_name"),
        month=month_start("order_time"),
    )
    raw_monthly_sales = aggregate(
        lines, [*DISH, "month"], lines="count(1)", prices="sum(price)", units="sum(qty)"
    )
    monthly_sales = aggregate(
        normalize_categories(raw_monthly_sales).repartition(*DISH),
        [*DISH, "month"],
        x="ln(CAST(sum(prices) AS double) / sum(lines))",
        y="ln(sum(units))",
    )
    dish_stats = aggregate(
        monthly_sales, DISH, cells="count(1)", xx="regr_sxx(y, x)", xy="regr_sxy(y, x)"
    )
    elasticities = aggregate(
        dish_stats,
        ["category"],
        dish_count="count(1)",
        cell_count="sum(cells)",
        elasticity=f"IF(sum(xx) >= {MIN_PRICE_VARIATION}, sum(xy) / sum(xx), NULL)",
    )
    return with_columns(
        elasticities,
        plausible="coalesce(elasticity BETWEEN {} AND {}, FALSE)".format(
            *PLAUSIBLE_RANGE
        ),
    )
