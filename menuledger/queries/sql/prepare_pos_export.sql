SELECT
    site_id, raw_rows, kept_rows, repaired_rows, first_time, last_time, revenue,
    coalesce(dishes, 0) AS item_count, coalesce(sections, 0) AS category_count, min_price, max_price, mean_cost_rate
FROM (
    SELECT
        site_id, count(*) AS raw_rows, count(qty) AS kept_rows,
        count(qty) FILTER (repaired IS NOT NULL) AS repaired_rows,
        min(order_time) AS first_time, max(order_time) AS last_time,
        coalesce(sum(qty * till_sales.price), 0)::DOUBLE AS revenue
    FROM repaired_export LEFT JOIN till_sales USING (pos_row_id, site_id) GROUP BY site_id
)
LEFT JOIN (
    SELECT
        site_id, count(*) AS dishes, count(DISTINCT category) AS sections,
        min(sell_price) AS min_price, max(sell_price) AS max_price,
        avg(cost_per_unit / sell_price) FILTER (sell_price > 0) AS mean_cost_rate
    FROM menu_from_median_price GROUP BY site_id
) USING (site_id)
