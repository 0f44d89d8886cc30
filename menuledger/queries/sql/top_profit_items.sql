SELECT
    site_id, row_number() OVER (PARTITION BY site_id ORDER BY gross_profit DESC, item_name)::INT AS ordinal,
    item_name, category, menu_class, units_sold, revenue, gross_profit, waste_cost, gp_after_waste
FROM item_performance JOIN menu_engineering USING (site_id, item_name, units_sold)
QUALIFY ordinal <= 10
