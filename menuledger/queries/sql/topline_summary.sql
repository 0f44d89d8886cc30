SELECT
    site_id,
    sum(units_sold)::BIGINT AS total_units_sold,
    sum(revenue)::DOUBLE AS total_revenue,
    sum(gross_profit)::DOUBLE AS total_gp,
    sum(waste_cost)::DOUBLE AS total_waste_cost,
    sum(gp_after_waste)::DOUBLE AS total_gp_after_waste,
    if(total_revenue > 0, total_gp / total_revenue, 0) AS avg_gp_pct,
    if(total_revenue > 0, total_gp_after_waste / total_revenue, 0) AS avg_gp_pct_after_waste,
    coalesce(any_value(day_count), 0) AS days_of_data
FROM performance
LEFT JOIN (SELECT site_id, count(DISTINCT order_time::DATE) AS day_count FROM sales GROUP BY ALL) USING (site_id)
GROUP BY site_id
