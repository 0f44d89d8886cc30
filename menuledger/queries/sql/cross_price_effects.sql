WITH cells AS (
    SELECT
        site_id, regexp_replace(item_name, $PADDING, '', 'g') AS dish, date_trunc('month', order_time) AS month,
        ln(avg(price)) AS x, ln(sum(qty)) AS y
    FROM prepare_sales WHERE qty > 0 AND price > 0 GROUP BY ALL
),
points AS (
    SELECT site_id, own.dish AS item_name, other.dish AS other_name, own.y, own.x, other.x AS z
    FROM cells AS own JOIN cells AS other USING (site_id, month) WHERE own.dish <> other.dish
),
fits AS (
    SELECT
        site_id, item_name, other_name, count(*) AS month_count, var_pop(x) AS xx, var_pop(z) AS zz,
        covar_pop(x, z) AS xz,
        if(least(xx, zz) >= 1e-6 AND xz * xz <= 0.99 * xx * zz, xx * zz - xz * xz, NULL) AS determinant,
        (zz * covar_pop(x, y) - xz * covar_pop(z, y)) / determinant AS own_slope,
        (xx * covar_pop(z, y) - xz * covar_pop(x, y)) / determinant AS cross_slope
    FROM points GROUP BY site_id, item_name, other_name HAVING month_count >= 6
),
errors AS (
    SELECT
        site_id, item_name, other_name, month_count, own_slope, cross_slope,
        sqrt(var_pop(y - own_slope * x - cross_slope * z) * any_value(xx / determinant / (month_count - 3))) AS error
    FROM points JOIN fits USING (site_id, item_name, other_name) GROUP BY ALL
)
SELECT
    site_id, item_name, other_name, month_count,
    if(abs(own_slope) < 1e-6, 0, own_slope) AS own_elasticity,
    if(abs(cross_slope) < 1e-6, 0, cross_slope) AS cross_elasticity,
    if(error < 1e-6, 0, error) AS cross_std_error
FROM errors
