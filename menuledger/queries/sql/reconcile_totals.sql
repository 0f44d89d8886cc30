SELECT
    site_id,
    total_units_sold AS topline_units,
    category_units,
    coalesce(sold.units, 0)::BIGINT AS line_units,
    coalesce(sold.unmatched, 0)::BIGINT AS unmatched_units,
    total_revenue AS topline_revenue,
    category_revenue,
    coalesce(sold.takings, 0)::DOUBLE AS line_revenue,
    unallocated_waste,
    abs(topline_units - category_units) > 2 AS units_mismatch,
    abs(topline_revenue - category_revenue) > greatest(1, 0.001 * topline_revenue) AS revenue_mismatch
FROM topline_summary
JOIN (
    SELECT site_id, sum(units_sold)::BIGINT AS category_units, sum(total_revenue) AS category_revenue
    FROM category_summary GROUP BY ALL
) USING (site_id)
JOIN (
    SELECT site_id, sum(if(units_sold = 0, waste_cost, 0)) AS unallocated_waste FROM item_performance GROUP BY ALL
) USING (site_id)
LEFT JOIN (
    SELECT site_id, sum(qty) AS units, sum(qty) FILTER (item_id IS NULL) AS unmatched, sum(qty * price) AS takings
    FROM sales GROUP BY ALL
) AS sold USING (site_id)
