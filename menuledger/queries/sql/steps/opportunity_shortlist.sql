WITH candidates (site_id, list_no, most, rule_name, subject, metric) AS (
    SELECT site_id, 1, 5, 'underpriced_driver', item_name, gross_profit::DOUBLE
    FROM items WHERE contains(tags, 'Underpriced Driver')
    UNION ALL
    SELECT site_id, 2, 5, 'premium_puzzle', item_name, gross_profit::DOUBLE
    FROM items WHERE menu_class = 'Puzzle' AND contains(tags, 'Premium Opportunity')
    UNION ALL
    SELECT site_id, 3, 5, 'plowhorse', item_name, units_sold::DOUBLE FROM items WHERE menu_class = 'Plowhorse'
    UNION ALL
    SELECT DISTINCT site_id, 4, 3, 'weak_category', category, cat_revenue::DOUBLE
    FROM items WHERE cat_margin < site_margin - $TINY
    UNION ALL
    SELECT site_id, 5, 5, 'waste_cut', item_name, waste_cost::DOUBLE FROM items WHERE waste_cost > 0
    UNION ALL
    SELECT
        site_id, 6, 1, 'quiet_day',
        first(day_of_week ORDER BY total_covers DESC, day_no) || '/' || first(day_of_week ORDER BY total_covers,
        day_no),
        max(total_covers) - min(total_covers)
    FROM bookings_by_weekday WHERE site_id IN (SELECT site_id FROM menu) GROUP BY site_id
),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, list_no ORDER BY metric DESC, subject) AS place
    FROM candidates QUALIFY place <= most
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY list_no, place)::INT AS ordinal, rule_name, subject,
    metric
FROM listed QUALIFY ordinal <= 10
