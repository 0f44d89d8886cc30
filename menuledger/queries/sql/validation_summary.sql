SELECT
    site_id, n_items IS NOT NULL AND n_lines IS NOT NULL AS valid,
    coalesce(n_items, 0) AS item_count, coalesce(n_lines, 0) AS line_count,
    mean_price, min_price, max_price, first_time, last_time, span_days,
    coalesce(wasted, 0) AS total_waste_cost, coalesce(sections, '') AS categories
FROM venues
LEFT JOIN (
    SELECT
        site_id, count(*) AS n_items, sum(waste_cost) AS wasted,
        avg(sell_price) AS mean_price, min(sell_price) AS min_price, max(sell_price) AS max_price,
        string_agg(DISTINCT category, '|' ORDER BY category) AS sections
    FROM item_performance GROUP BY site_id
) USING (site_id)
LEFT JOIN (SELECT site_id, count(*) AS n_lines FROM sales GROUP BY site_id) USING (site_id)
LEFT JOIN date_coverage USING (site_id)
