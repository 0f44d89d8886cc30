SELECT site_id, sheet, count(*) AS row_count
FROM (
    SELECT site_id, 'Menu_Performance' AS sheet FROM item_performance
    UNION ALL SELECT site_id, 'Category_Summary' FROM category_summary
    UNION ALL SELECT site_id, 'Staff_Performance' FROM staff_performance
    UNION ALL SELECT site_id, 'Booking_Summary' FROM bookings_by_weekday
    UNION ALL SELECT site_id, 'Waste' FROM load_waste
    UNION ALL SELECT site_id, 'Time_Monthly' FROM sales_by_month
    UNION ALL SELECT site_id, 'Time_DayOfWeek' FROM sales_by_weekday
    UNION ALL SELECT site_id, 'Time_Dayparts' FROM sales_by_daypart
    UNION ALL SELECT site_id, 'Data_Quality' FROM venues, range(9)
)
JOIN venues USING (site_id)
GROUP BY ALL
