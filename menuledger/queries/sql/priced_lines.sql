SELECT line_id, site_id, order_time, item_name, qty, line_revenue::DOUBLE AS line_revenue,
    line_gp AS line_gp_after_waste
FROM valued_sales
