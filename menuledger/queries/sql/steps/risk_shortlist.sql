WITH candidates (site_id, list_no, most, direction, rule_name, subject, metric) AS (
    SELECT site_id, 1, 5, 1, 'overpriced', item_name, units_sold::DOUBLE FROM items
    WHERE contains(tags, 'Overpriced Risk')
    UNION ALL
    SELECT site_id, 2, 5, 1, 'true_dog', item_name, gp_after_waste::DOUBLE
    FROM items WHERE units_sold <= units_at[5] + 1e-6 AND gp_pct_after_waste <= net_margin_at[4] + $TINY
    UNION ALL
    SELECT site_id, 3, 5, -1, 'heavy_waste', item_name, waste_cost::DOUBLE
    FROM items WHERE contains(tags, 'Top Waste Contributor')
    UNION ALL
    SELECT DISTINCT site_id, 4, NULL, 0, 'small_category', category, cat_revenue::DOUBLE
    FROM items WHERE 100 * cat_revenue < 8 * site_revenue
),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, list_no ORDER BY direction * metric, subject) AS place
    FROM candidates QUALIFY most IS NULL OR place <= most
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY list_no, place)::INT AS ordinal, rule_name, subject,
    metric
FROM listed QUALIFY ordinal <= 10
