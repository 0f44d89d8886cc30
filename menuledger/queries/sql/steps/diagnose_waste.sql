WITH listed AS (SELECT DISTINCT site_id, coalesce(item_name, '') AS raw_name, true AS known FROM menu_rows),
facts AS (
    SELECT
        site_id,
        count(*) AS n,
        count(DISTINCT raw_name) FILTER (known IS NULL) AS strays,
        count(*) FILTER (portions < 0) AS negative,
        count(*) FILTER (portions > 100) AS high
    FROM (
        SELECT
            site_id, coalesce(item_name, '') AS raw_name,
            try_cast(regexp_extract(waste_qty, $NUMBER) AS DECIMAL(15, 6)) AS portions
        FROM waste_log JOIN venues USING (site_id)
    ) LEFT JOIN listed USING (site_id, raw_name)
    GROUP BY site_id
)
SELECT site_id, check_name, severity, penalty, measure
FROM facts, LATERAL (VALUES
    ('unmatched_items', if(10 * strays > n, 'warning', 'info'), least(20, 100 * strays / n), strays),
    ('negative_qty', 'warning', 15, negative),
    ('high_qty', 'info', 0, high)
) AS checks (check_name, severity, penalty, measure)
WHERE measure > 0
