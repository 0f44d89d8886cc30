SELECT
    site_id, item_name, category, price::DOUBLE AS sell_price, cost::DOUBLE AS cost_per_unit, gp_pct, units_sold,
    waste_qty::DOUBLE AS waste_qty, waste_cost::DOUBLE AS waste_cost, revenue::DOUBLE AS revenue,
    gross_profit::DOUBLE AS gross_profit, gp_after_waste::DOUBLE AS gp_after_waste, gp_pct_after_waste
FROM performance
