SELECT
    site_id, strftime(order_time, '%Y-%m') AS year_month, item_name, count(*) AS line_count,
    sum(qty)::BIGINT AS units_sold,
    coalesce(sum(qty * price), 0)::DOUBLE AS revenue, coalesce(sum(qty * unit_gp), 0)::DOUBLE AS gross_profit
FROM sales GROUP BY ALL
