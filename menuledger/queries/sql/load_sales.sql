SELECT line_id, site_id, order_id, order_time, item_name, qty, staff_id
FROM typed_lines WHERE order_time IS NOT NULL AND qty > 0
