WITH cells AS (
    SELECT
        site_id, regexp_replace(item_name, $PADDING, '', 'g') AS dish, labels.category, date_trunc('month', order_time),
        ln(avg(price)) AS log_price, ln(sum(qty)) AS log_units
    FROM prepare_sales JOIN category_labels AS labels ON raw = prepare_sales.category
    WHERE qty > 0 AND price > 0 GROUP BY ALL
),
centred AS (
    SELECT *, log_price - avg(log_price) OVER same_dish AS x, log_units - avg(log_units) OVER same_dish AS y
    FROM cells WINDOW same_dish AS (PARTITION BY site_id, dish, category)
)
SELECT
    category, count(DISTINCT (site_id, dish)) AS dish_count, count(*) AS cell_count,
    if(sum(x * x) >= 1e-9, sum(x * y) / sum(x * x), NULL) AS elasticity,
    coalesce(elasticity BETWEEN -2 AND -0.1, false) AS plausible
FROM centred GROUP BY category
