SELECT
    site_id, item_name, revenue, gp_after_waste,
    cost_per_unit * 1.05 AS new_cost,
    (sell_price - new_cost) * units_sold - waste_cost AS new_gp_after_waste,
    new_gp_after_waste - gp_after_waste AS delta_gp_after_waste
FROM item_performance
