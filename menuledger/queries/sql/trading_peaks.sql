SELECT site_id, strongest_day, weakest_day, strongest_daypart, weakest_daypart, fri_sat_share
FROM (
    SELECT
        site_id,
        first(day_of_week ORDER BY revenue DESC, day_no) AS strongest_day,
        first(day_of_week ORDER BY revenue, day_no) AS weakest_day,
        if(sum(revenue) > 1e-9, sum(if(day_no IN (5, 6), revenue, 0)) / sum(revenue), 0) AS fri_sat_share
    FROM sales_by_weekday GROUP BY site_id
)
LEFT JOIN (
    SELECT
        site_id,
        first(daypart ORDER BY revenue DESC, daypart) AS strongest_daypart,
        first(daypart ORDER BY revenue, daypart) AS weakest_daypart
    FROM sales_by_daypart GROUP BY site_id
) USING (site_id)
