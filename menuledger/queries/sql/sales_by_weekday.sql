SELECT
    site_id, dayname(order_time) AS day_of_week, isodow(order_time)::INT AS day_no,
    sum(line_revenue)::DOUBLE AS revenue, sum(line_gp) AS gp_after_waste, count(*) AS line_count
FROM valued_sales GROUP BY ALL
