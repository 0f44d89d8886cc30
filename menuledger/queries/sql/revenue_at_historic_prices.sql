WITH edits AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY site_id, item_name, effective_at ORDER BY change_id DESC) = 1
),
priced AS (
    SELECT
        sales.site_id, strftime(order_time, '%Y-%m') AS year_month, qty, sales.price AS listed_price,
        CASE change_type WHEN 'upsert' THEN edits.price WHEN 'delete' THEN NULL ELSE sales.price END AS price,
        CASE change_type WHEN 'upsert' THEN edits.unit_gp WHEN 'delete' THEN NULL ELSE sales.unit_gp END AS unit_gp
    FROM sales ASOF LEFT JOIN edits
        ON edits.site_id = sales.site_id AND edits.item_name = sales.item_name AND order_time >= effective_at
)
SELECT
    site_id, year_month, count(*) AS line_count, count(*) - count(price) AS unpriced_lines,
    coalesce(sum(qty * price), 0)::DOUBLE AS revenue,
    coalesce(sum(qty * unit_gp), 0)::DOUBLE AS gross_profit,
    coalesce(sum(qty * listed_price), 0)::DOUBLE AS snapshot_revenue
FROM priced GROUP BY ALL
