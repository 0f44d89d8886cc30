WITH ranked AS (SELECT * FROM rank_quadrants JOIN performance USING (site_id, item_name, units_sold)),
recalls AS (
    SELECT
        site_id,
        avg(if(quadrant = 'Star', 1, 0)) FILTER (label = 'star') AS star_recall,
        avg(if(quadrant = 'Dog', 1, 0)) FILTER (label = 'dog') AS dog_recall,
        avg(if(waste_qty > 10, 1, 0)) FILTER (label = 'high_waste') AS waste_recall
    FROM expected_dishes LEFT JOIN ranked USING (site_id, item_name) GROUP BY site_id
),
figures AS (
    SELECT
        site_id,
        round(avg(margin_pct), 10) AS mean_margin_pct,
        100 * sum(waste_cost) / nullif(sum(gross_profit), 0) AS waste_impact_pct
    FROM ranked WHERE site_id IN (SELECT site_id FROM item_labels) GROUP BY site_id
)
SELECT
    site_id, star_recall, dog_recall, waste_recall, mean_margin_pct, waste_impact_pct,
    if(star_recall >= 0.5, 1, 0) + if(dog_recall >= 0.3, 1, 0) + if(waste_recall >= 0.5, 1, 0)
        + if(mean_margin_pct BETWEEN 40 AND 80, 1, 0) + 1 AS passed_checks,
    CASE WHEN passed_checks >= 4 THEN 'working' WHEN passed_checks = 3 THEN 'needs_improvement' ELSE 'needs_work' END
        AS verdict
FROM figures LEFT JOIN recalls USING (site_id)
