SELECT
    site_id, item_name, category, price::DOUBLE AS sell_price, line_count,
    round_even(price * rate, 2)::DOUBLE AS cost_per_unit,
    round_even(price - round_even(price * rate, 2)::DECIMAL(38, 12), 2)::DOUBLE AS gp_per_unit
FROM (
    SELECT
        site_id, item_name, category, median(exact_price::DECIMAL(38, 12)) AS price, count(*) AS line_count,
        CASE
            WHEN category ILIKE '%starter%' THEN 0.285 WHEN category ILIKE '%main%' THEN 0.32
            WHEN category ILIKE '%dessert%' THEN 0.25 WHEN category ILIKE '%drink%' THEN 0.20
            WHEN category ILIKE '%side%' THEN 0.30 ELSE 0.315
        END AS rate
    FROM till_sales GROUP BY site_id, item_name, category
)
