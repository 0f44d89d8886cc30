SELECT
    line_id, site_id, order_time, item_name, qty,
    coalesce(qty * sales.price, 0) AS line_revenue,
    coalesce(qty * gp_after_waste / units_sold, 0) AS line_gp,
    CASE
        WHEN hour(order_time) < 5 THEN 'Overnight' WHEN hour(order_time) < 11 THEN 'Breakfast'
        WHEN hour(order_time) < 15 THEN 'Lunch' WHEN hour(order_time) < 17 THEN 'Afternoon'
        WHEN hour(order_time) < 22 THEN 'Dinner' ELSE 'Late Night'
    END AS daypart,
    bool_or(hour(order_time) + minute(order_time) > 0) OVER (PARTITION BY site_id) AS site_has_times,
    coalesce(qty * sales.unit_gp, 0) AS line_gross_profit,
    received_at
FROM sales LEFT JOIN performance USING (site_id, item_name)
