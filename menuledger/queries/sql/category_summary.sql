SELECT
    site_id, category,
    sum(units_sold)::BIGINT AS units_sold,
    sum(revenue)::DOUBLE AS total_revenue,
    sum(gross_profit)::DOUBLE AS total_gp,
    sum(waste_cost)::DOUBLE AS total_waste,
    sum(gp_after_waste)::DOUBLE AS total_gp_after_waste,
    if(total_revenue > 0, total_gp / total_revenue, 0) AS gp_pct,
    if(total_revenue > 0, total_gp_after_waste / total_revenue, 0) AS gp_pct_after_waste
FROM performance GROUP BY site_id, category
