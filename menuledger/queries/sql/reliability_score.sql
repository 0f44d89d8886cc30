SELECT
    site_id,
    (100 - sum(points))::INT AS score,
    CASE WHEN score >= 80 THEN 'high' WHEN score >= 60 THEN 'medium' ELSE 'low' END AS reliability_level,
    coalesce(string_agg(reason, ',' ORDER BY place) FILTER (points > 0), '') AS reasons
FROM (SELECT * FROM quality_profile LEFT JOIN date_coverage USING (site_id)), LATERAL (VALUES
    (1, 'few_lines', CASE WHEN line_count < 5000 THEN 20 WHEN line_count < 20000 THEN 10 ELSE 0 END),
    (2, 'few_days', CASE WHEN days_covered >= 180 THEN 0 WHEN days_covered >= 90 THEN 10 ELSE 20 END),
    (3, 'date_gaps', if(has_gaps, 10, 0)),
    (4, 'no_menu', if(item_count = 0, 5, 0)),
    (5, 'no_waste', if(waste_count = 0, 5, 0)),
    (6, 'no_staff', if(staff_count = 0, 5, 0)),
    (7, 'no_bookings', if(booking_count = 0, 5, 0))
) AS penalties (place, reason, points)
GROUP BY site_id
