WITH entries AS (
    SELECT site_id, order_time::DATE AS business_date, 1 AS line, qty * price AS takings, qty * unit_gp AS profit
    FROM sales
    UNION ALL BY NAME
    SELECT site_id, waste_date AS business_date, waste_cost AS written_off
    FROM waste JOIN (SELECT DISTINCT waste_id, waste_date FROM waste_log) USING (waste_id)
    WHERE item_id IS NOT NULL
    UNION ALL BY NAME
    SELECT
        site_id, booking_datetime::DATE AS business_date, covers,
        regexp_replace(lower(status), '[^a-z]', '', 'g') IN ('noshow', 'cancelled') AS lost
    FROM bookings
), days AS (
    SELECT
        site_id, business_date, count(line) AS line_count,
        coalesce(sum(takings), 0)::DOUBLE AS revenue,
        coalesce(sum(profit), 0)::DOUBLE AS gross_profit,
        coalesce(sum(written_off), 0)::DOUBLE AS waste_cost,
        gross_profit - waste_cost AS gp_after_waste,
        coalesce(sum(covers) FILTER (lost IS NOT TRUE), 0)::BIGINT AS kept_covers,
        coalesce(sum(covers) FILTER (lost), 0)::BIGINT AS lost_covers
    FROM entries WHERE business_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, (
    SELECT median(earlier.revenue) FROM days AS earlier
    WHERE earlier.site_id = days.site_id AND earlier.line_count > 0
        AND days.business_date - earlier.business_date IN (7, 14, 21, 28, 35, 42, 49, 56)
) AS usual_revenue
FROM days
