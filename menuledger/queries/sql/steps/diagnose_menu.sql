WITH facts AS (
    SELECT
        site_id,
        count(*) AS n,
        n - count(DISTINCT coalesce(item_name, '')) AS repeats,
        count(*) FILTER (regexp_replace(coalesce(category, ''), $PADDING, '', 'g') = '') AS blanks,
        count(*) FILTER (cost > price AND price > 0) AS losing,
        count(*) FILTER (price <= 0) AS free,
        count(*) FILTER (price > 100 OR (price > 0 AND price < 1)) AS extreme,
        count(DISTINCT nullif(sell_price, '')) AS prices,
        count(DISTINCT nullif(category, '')) AS sections
    FROM (
        SELECT
            *,
            try_cast(regexp_extract(sell_price, $NUMBER) AS DECIMAL(15, 6)) AS price,
            try_cast(regexp_extract(cost_per_unit, $NUMBER) AS DECIMAL(15, 6)) AS cost
        FROM menu_rows JOIN venues USING (site_id)
    )
    GROUP BY site_id
)
SELECT site_id, check_name, severity, penalty::DOUBLE AS penalty, measure
FROM facts, LATERAL (VALUES
    ('duplicate_names', 'critical', 30, repeats, repeats > 0),
    ('blank_category', 'error', 20, blanks, blanks > 0),
    ('negative_gp', 'warning', 10, losing, losing > 0),
    ('nonpositive_price', 'warning', 5, free, free > 0),
    ('extreme_prices', 'info', 0, extreme, extreme > 0),
    ('few_prices', 'info', 5, prices, prices < 0.3 * n AND n > 10),
    ('few_categories', 'info', 0, sections, sections < 3 AND n > 20)
) AS checks (check_name, severity, penalty, measure, found)
WHERE found
