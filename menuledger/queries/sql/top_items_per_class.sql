SELECT
    site_id, menu_class,
    row_number() OVER (PARTITION BY site_id, menu_class ORDER BY gross_profit DESC, item_name)::INT AS ordinal,
    item_name, category, units_sold, revenue, gross_profit, gp_after_waste, gp_pct_after_waste
FROM item_performance JOIN menu_engineering USING (site_id, item_name, units_sold)
QUALIFY ordinal <= 10
