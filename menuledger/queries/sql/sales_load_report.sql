SELECT
    site_id,
    count(*) AS raw_lines,
    count(order_time) FILTER (qty > 0) AS loaded_lines,
    count(*) - count(order_time) AS bad_time_lines,
    count(order_time) FILTER (qty <= 0) AS bad_qty_lines
FROM typed_lines GROUP BY site_id
