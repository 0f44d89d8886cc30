WITH top_prices AS (
    SELECT site_id, quantile_cont(price::DOUBLE, 0.99) AS q99 FROM menu WHERE price > 0 GROUP BY site_id
),
counts AS (
    SELECT
        site_id,
        (SELECT count(*) FROM menu WHERE site_id = v.site_id) AS item_count,
        (SELECT count(*) FROM sales WHERE site_id = v.site_id) AS line_count,
        (SELECT count(*) FROM load_waste WHERE site_id = v.site_id) AS waste_count,
        (SELECT count(*) FROM staff_roster WHERE site_id = v.site_id) AS staff_count,
        (SELECT count(*) FROM bookings WHERE site_id = v.site_id) AS booking_count,
        (SELECT count(*) FROM typed_menu WHERE site_id = v.site_id AND price + cost IS NULL) AS missing_price_count,
        (SELECT count(*) FROM menu WHERE site_id = v.site_id AND price <= 0) AS nonpositive_price_count,
        (SELECT count(order_time) FROM typed_lines WHERE site_id = v.site_id AND qty <= 0) AS nonpositive_qty_count,
        (
            SELECT count(*) FROM menu JOIN top_prices USING (site_id) WHERE site_id = v.site_id
                AND price > 1.5 * q99 + 1e-9
        ) AS high_price_count
    FROM (SELECT site_id FROM venues UNION SELECT site_id FROM menu_rows) AS v
)
SELECT counts.*, coalesce(nullif(concat_ws(
    ',',
    if(line_count = 0, 'no_sales', NULL),
    if(has_gaps, 'date_gaps', NULL),
    if(missing_price_count > 0, 'missing_price', NULL),
    if(nonpositive_price_count > 0, 'nonpositive_price', NULL),
    if(nonpositive_qty_count > 0, 'nonpositive_qty', NULL),
    if(high_price_count > 0, 'high_price', NULL)
), ''), 'all_clear') AS notes
FROM counts LEFT JOIN date_coverage USING (site_id)
