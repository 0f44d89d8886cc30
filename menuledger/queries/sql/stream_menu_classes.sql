SELECT site_id, item_name, units_sold, revenue, gross_profit, volume_cutoff, menu_class
FROM item_performance JOIN menu_engineering USING (site_id, item_name, units_sold)
