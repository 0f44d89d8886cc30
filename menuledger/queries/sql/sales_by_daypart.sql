SELECT site_id, daypart, sum(line_revenue)::DOUBLE AS revenue, sum(line_gp) AS gp_after_waste, count(*) AS line_count
FROM valued_sales WHERE site_has_times GROUP BY ALL
