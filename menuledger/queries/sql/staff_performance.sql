SELECT
    site_id, staff_id, staff_name, staff_role, orders_handled, units_sold, revenue, gp,
    1920 * roster_size * orders_handled / sum(orders_handled) OVER (PARTITION BY site_id) AS est_hours,
    revenue / est_hours AS revenue_per_hour,
    gp / est_hours AS gp_per_hour,
    row_number() OVER (PARTITION BY site_id ORDER BY round(gp * 100) / orders_handled DESC, staff_id)::INT AS ordinal
FROM (
    SELECT
        site_id, staff_id, count(*) AS orders_handled, sum(qty)::BIGINT AS units_sold,
        coalesce(sum(qty * price), 0)::DOUBLE AS revenue, coalesce(sum(qty * unit_gp), 0)::DOUBLE AS gp
    FROM sales WHERE staff_id IS NOT NULL GROUP BY ALL
)
JOIN (SELECT site_id, count(*) AS roster_size FROM staff_roster GROUP BY ALL) USING (site_id)
LEFT JOIN staff_roster USING (site_id, staff_id)
