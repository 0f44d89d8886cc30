WITH unknown AS (
    SELECT site_id, item_name, row_number() OVER (PARTITION BY site_id ORDER BY min(line_id)) AS k
    FROM sales WHERE item_id IS NULL GROUP BY site_id, item_name
),
sizes AS (SELECT site_id, count(*) AS menu_size FROM menu GROUP BY site_id)
SELECT
    line_id, site_id, item_name, qty,
    coalesce(sales.item_id, coalesce(menu_size, 0) + k) AS item_id,
    sales.item_id IS NOT NULL AS on_menu
FROM sales LEFT JOIN unknown USING (site_id, item_name) LEFT JOIN sizes USING (site_id)
