SELECT site_id, item_name, tags FROM items
