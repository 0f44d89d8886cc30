SELECT site_id, item_name, item_id, count(*) AS line_count FROM resolve_sales_items WHERE NOT on_menu GROUP BY ALL
