SELECT *, revenue / assumed_hours AS revenue_per_hour, gp / assumed_hours AS gp_per_hour
FROM (
    SELECT
        site_id, staff_name, sum(orders_handled)::BIGINT AS orders_handled, sum(units_sold)::BIGINT AS units_sold,
        sum(revenue) AS revenue, sum(gp) AS gp
    FROM staff_performance WHERE staff_name IS NOT NULL GROUP BY ALL
)
JOIN (
    SELECT site_id, (0.6 * 8 * count(DISTINCT order_time::DATE))::DOUBLE AS assumed_hours FROM sales GROUP BY ALL
) USING (site_id)
