SELECT
    site_id, order_time::DATE AS sale_date, daypart, count(*) AS line_count, sum(qty)::BIGINT AS units,
    sum(line_revenue)::DOUBLE AS revenue, sum(line_gross_profit)::DOUBLE AS gross_profit,
    count(*) FILTER (received_at > order_time + INTERVAL 24 HOUR) AS late_lines
FROM (SELECT DISTINCT * FROM valued_sales) GROUP BY ALL
