WITH spaced AS (
    SELECT
        site_id, order_time,
        order_time::DATE - lag(order_time::DATE) OVER (PARTITION BY site_id ORDER BY order_time) - 1 AS gap
    FROM load_sales
)
SELECT
    site_id,
    count(order_time) > 0 AS has_datetime,
    min(order_time) AS first_time,
    max(order_time) AS last_time,
    count(DISTINCT order_time::DATE) AS days_covered,
    date_diff('second', first_time, last_time) // 86400 AS span_days,
    greatest(max(gap), 0) > 0 AS has_gaps,
    greatest(max(gap), 0) AS longest_gap_days,
    coalesce(bool_and(hour(order_time) + minute(order_time) = 0), false) AS date_only
FROM (SELECT DISTINCT site_id FROM order_lines) LEFT JOIN spaced USING (site_id)
GROUP BY site_id
