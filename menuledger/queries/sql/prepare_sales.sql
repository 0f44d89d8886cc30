SELECT pos_row_id, site_id, order_time, item_name, category, qty, price::DOUBLE AS price FROM till_sales
