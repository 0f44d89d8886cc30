SELECT
    site_id, dayname(booking_datetime) AS day_of_week, isodow(booking_datetime)::INT AS day_no,
    count(*) AS booking_count,
    coalesce(sum(covers), 0)::BIGINT AS total_covers,
    count(*) FILTER (regexp_replace(lower(status), '[^a-z]', '', 'g') IN ('noshow', 'cancelled')) AS no_show_count,
    total_covers / booking_count AS avg_covers_per_booking,
    100 * no_show_count / booking_count AS no_show_rate_pct
FROM bookings WHERE booking_datetime IS NOT NULL GROUP BY 1, 2, 3
