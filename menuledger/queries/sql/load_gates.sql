WITH judged (site_id, ordinal, is_bad) AS (
    SELECT site_id, 1, category = 'Uncategorized' FROM typed_menu
    UNION ALL SELECT site_id, 2, price IS NULL OR cost IS NULL OR item_name = '' FROM typed_menu
    UNION ALL SELECT site_id, 3, count(*) > 1 FROM usable_menu GROUP BY site_id, item_name
    UNION ALL SELECT site_id, 4, order_time IS NULL FROM typed_lines
    UNION ALL SELECT site_id, 5, item_id IS NULL FROM sales
),
limits (ordinal, gate, most) AS (VALUES
    (1, 'uncategorized', 0), (2, 'unusable_menu_rows', 5), (3, 'duplicate_names', 0),
    (4, 'bad_dates', 5), (5, 'unmatched_sales', 20)
)
SELECT site_id, gate, ordinal, count(*) FILTER (is_bad) AS bad, count(is_bad) AS total,
    100 * bad <= most * total AS passed
FROM (SELECT site_id, limits.* FROM venues, limits) LEFT JOIN judged USING (site_id, ordinal)
GROUP BY site_id, gate, ordinal, most
