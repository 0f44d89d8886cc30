SELECT waste_id, site_id, item_name, item_id, waste_qty::DOUBLE AS waste_qty, waste_cost::DOUBLE AS waste_cost
FROM waste WHERE item_id IS NOT NULL
