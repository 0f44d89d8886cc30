-- The loaded lines, each beside its menu item if it has one.
SELECT * FROM typed_lines LEFT JOIN menu USING (site_id, item_name) WHERE order_time IS NOT NULL AND qty > 0
