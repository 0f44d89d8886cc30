SELECT
    site_id,
    CASE
        WHEN order_time IS NULL THEN 'bad_time' WHEN qty <= 0 THEN 'bad_qty'
        WHEN item_id IS NULL THEN 'unknown_item' ELSE 'matched'
    END AS outcome,
    count(*) AS line_count,
    sum(qty) FILTER (order_time IS NOT NULL AND qty > 0)::BIGINT AS units,
    max(order_time) FILTER (qty > 0) AS last_order_time
FROM (SELECT DISTINCT * FROM typed_lines) LEFT JOIN menu USING (site_id, item_name)
GROUP BY ALL
