SELECT
    site_id, received_at::DATE AS arrival_date,
    count(*) AS raw_lines,
    count(*) - count(order_time) AS bad_time_lines,
    count(order_time) FILTER (qty > 0) AS loaded_lines,
    count(order_time) FILTER (qty > 0 AND item_id IS NULL) AS unmatched_lines,
    20 * bad_time_lines > raw_lines AS date_alert,
    5 * unmatched_lines > loaded_lines AS menu_alert
FROM typed_lines LEFT JOIN menu USING (site_id, item_name)
GROUP BY site_id, arrival_date
