WITH raw AS (
    SELECT
        site_id, 'menu' AS source, coalesce(item_name, '') AS item_name,
        try_cast(regexp_extract(sell_price, $NUMBER) AS DECIMAL(15, 6)) AS price,
        try_cast(regexp_extract(cost_per_unit, $NUMBER) AS DECIMAL(15, 6)) AS cost
    FROM menu_rows
    UNION ALL SELECT site_id, 'sales', coalesce(item_name, ''), NULL, NULL FROM order_lines
    UNION ALL SELECT site_id, 'waste', coalesce(item_name, ''), NULL, NULL FROM waste_log
), counted AS (
    SELECT
        site_id, source, item_name, count(*) AS n,
        count(*) FILTER (cost > price AND price > 0) AS losing,
        sum(n) OVER (PARTITION BY site_id, source) AS in_source,
        bool_or(source = 'menu') OVER (PARTITION BY site_id, item_name) AS listed
    FROM raw GROUP BY 1, 2, 3
), found AS (
    SELECT 'menu' AS source, * FROM diagnose_menu
    UNION ALL SELECT 'sales', * FROM diagnose_sales
    UNION ALL SELECT 'waste', * FROM diagnose_waste
)
SELECT
    site_id, source, check_name, item_name, severity,
    if(check_name = 'negative_gp', losing, n) AS row_count, row_count / in_source AS row_share,
    row_number() OVER (PARTITION BY site_id, source, check_name ORDER BY row_count DESC, item_name)::INT AS ordinal
FROM found JOIN counted USING (site_id, source)
WHERE CASE check_name
    WHEN 'duplicate_names' THEN n > 1
    WHEN 'negative_gp' THEN losing > 0
    WHEN 'unmatched_items' THEN NOT listed
    WHEN 'dominant_item' THEN item_name <> '' AND 2 * n > in_source
END
