SELECT
    site_id, scenario,
    sum(revenue) AS base_revenue,
    sum(gp_after_waste) AS base_gp_after_waste,
    sum(new_revenue) AS scenario_revenue,
    sum(new_gp) AS scenario_gp_after_waste,
    round(scenario_revenue - base_revenue, 7) AS delta_revenue,
    round(scenario_gp_after_waste - base_gp_after_waste, 7) AS delta_gp_after_waste,
    CASE WHEN delta_gp_after_waste > 100 THEN 'positive' WHEN delta_gp_after_waste < -100 THEN 'negative'
        ELSE 'neutral' END
        AS direction
FROM (
    SELECT site_id, scenario, revenue, gp_after_waste, new_revenue, new_gp FROM repriced_items
    UNION ALL SELECT site_id, 'D_cost_inflation_5', revenue, gp_after_waste, revenue, new_gp_after_waste
    FROM cost_inflation
)
GROUP BY site_id, scenario
