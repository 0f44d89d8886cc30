"""Estimate cross-price elasticities between dishes.

For each pair of dishes at a venue, one dish's log monthly units are regressed on both log prices. A positive
coefficient on the other dish's price indicates a substitute, and a negative one a complement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from menuledger.functions.text import clean_name
from menuledger.functions.times import month_start
from menuledger.operators.frames import (
    ITEM_KEY,
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    enable_shuffle_reuse,
)

MIN_MONTHS = 6
# Coefficients are null if either price is nearly constant or the two prices are nearly collinear.
MIN_PRICE_VARIANCE = 1e-6
MAX_SQUARED_CORRELATION = 0.99
EPSILON = 1e-6
# To avoid skew, a large menu's pairs are spread across tasks in slices of about this size.
PAIRS_PER_SLICE = 20_000


def _build_price_histories(priced_sales: DataFrame, min_months: int) -> DataFrame:
    """Build a ``months`` map per dish, from month to log mean price (``x``) and log units (``y``)."""
    sales = priced_sales.filter("qty > 0 AND price > 0")
    lines = with_columns(
        sales, item_name=clean_name("item_name"), month=month_start("order_time")
    )
    monthly_sales = aggregate(
        lines,
        [*ITEM_KEY, "month"],
        x="ln(CAST(sum(price) AS double) / count(1))",
        y="ln(sum(qty))",
    )
    dishes = aggregate(
        monthly_sales,
        ITEM_KEY,
        months="map_from_entries(sort_array(collect_list(struct(month, struct(x, y)))))",
    )
    return dishes.filter(f"size(months) >= {min_months}")


def _build_dish_pairs(histories: DataFrame) -> DataFrame:
    """Self-join dishes within each venue, adding the observations (``points``) for the months they have in common."""
    num_slices_expr = f"CAST(ceil(pow(count(1) OVER (PARTITION BY site_id), 2) / {PAIRS_PER_SLICE}) AS int)"
    dishes = enable_shuffle_reuse(with_columns(histories, slices=num_slices_expr))
    join_keys = ["site_id", "slice"]
    num_partitions = int(
        histories.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = with_columns(dishes, slice="pmod(hash(item_name), slices)").repartition(
        num_partitions, *join_keys
    )
    right = dishes.selectExpr(
        "site_id",
        "item_name AS other_name",
        "months AS theirs",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    point_expr = (
        "named_struct('y', months[month].y, 'x', months[month].x, 'z', theirs[month].x)"
    )
    points_expr = f"transform(array_intersect(map_keys(months), map_keys(theirs)), month -> {point_expr})"
    pairs = with_columns_no_pushdown(
        left.join(right.hint("shuffle_hash"), join_keys).filter(
            "item_name <> other_name"
        ),
        points=points_expr,
    )
    return pairs.selectExpr(
        *ITEM_KEY, "other_name", "points", "CAST(size(points) AS bigint) AS month_count"
    )


def _mean_expr(term: str) -> str:
    return f"aggregate(points, 0D, (total, p) -> total + {term}) / month_count"


def estimate_cross_price_effects(
    priced_sales: DataFrame, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Estimate elasticities for each (``item_name``, ``other_name``) pair at a venue with ``min_months`` or more in common.

    Returns ``month_count``, the item's ``own_elasticity``, its ``cross_elasticity`` with respect to the other item's
    price, and that estimate's ``cross_std_error``. Samples are small, so only trust effects of several standard errors.
    """
    if min_months < 4:
        raise ValueError("Three coefficients and their error need four months")
    pairs = _build_dish_pairs(_build_price_histories(priced_sales, min_months)).filter(
        f"month_count >= {min_months}"
    )
    centred = {name: f"(p.{name} - mean_{name})" for name in "xyz"}
    with_means = with_columns_no_pushdown(
        pairs, **{f"mean_{name}": _mean_expr(f"p.{name}") for name in centred}
    )
    covariances = {
        a + b: _mean_expr(f"{centred[a]} * {centred[b]}")
        for a, b in ("xx", "zz", "xz", "xy", "zy")
    }
    is_identifiable = f"least(xx, zz) >= {MIN_PRICE_VARIANCE} AND xz * xz <= {MAX_SQUARED_CORRELATION} * xx * zz"
    fitted = with_columns_no_pushdown(
        with_columns_no_pushdown(with_means, **covariances),
        determinant=f"IF({is_identifiable}, xx * zz - xz * xz, NULL)",
        own_elasticity="(zz * xy - xz * zy) / determinant",
        cross_elasticity="(xx * zy - xz * xy) / determinant",
    )
    residual_expr = f"{centred['y']} - own_elasticity * {centred['x']} - cross_elasticity * {centred['z']}"
    mse_expr = _mean_expr(f"pow({residual_expr}, 2)")
    estimates = with_columns(
        fitted,
        cross_std_error=f"sqrt({mse_expr} / (month_count - 3) * xx / determinant)",
    )
    result_columns = ("own_elasticity", "cross_elasticity", "cross_std_error")
    result_exprs = [
        f"IF(abs({name}) < {EPSILON}, 0, {name}) AS {name}" for name in result_columns
    ]
    return estimates.selectExpr(*ITEM_KEY, "other_name", "month_count", *result_exprs)
