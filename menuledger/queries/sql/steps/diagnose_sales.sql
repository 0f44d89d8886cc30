WITH listed AS (SELECT DISTINCT site_id, coalesce(item_name, '') AS raw_name FROM menu_rows),
named AS (SELECT site_id, raw_name, count(*) AS times_sold FROM typed_lines GROUP BY ALL),
facts AS (
    SELECT
        site_id,
        count(line_id) AS n,
        n - count(order_time) AS undated,
        count(*) FILTER (raw_qty < 0) AS negative,
        count(*) FILTER (raw_qty = 0) AS zero,
        date_diff('second', min(order_time), max(order_time)) // 86400 AS span
    FROM venues LEFT JOIN typed_lines USING (site_id) GROUP BY site_id
),
names AS (
    SELECT
        *,
        (SELECT sum(times_sold) FROM named ANTI JOIN listed USING (site_id, raw_name) WHERE site_id = f.site_id)
            AS strays,
        (SELECT max(times_sold) FROM named WHERE site_id = f.site_id AND raw_name <> '') AS commonest,
        (SELECT count(*) FROM listed ANTI JOIN named USING (site_id, raw_name) WHERE site_id = f.site_id) AS unsold,
        (SELECT count(*) FROM menu_rows WHERE site_id = f.site_id) AS menu_size
    FROM facts AS f
)
SELECT site_id, check_name, severity, penalty, measure::BIGINT AS measure
FROM names, LATERAL (VALUES
    ('bad_dates', if(20 * undated > n, 'critical', 'warning'), least(30, 200 * undated / n), undated, undated > 0),
    ('unmatched_items', CASE WHEN 5 * strays > n THEN 'error' WHEN 20 * strays > n THEN 'warning' ELSE 'info' END,
        least(25, 100 * strays / n), strays, strays > 0),
    ('negative_qty', 'error', 15, negative, negative > 0),
    ('zero_qty', 'warning', 5, zero, zero > 0),
    ('low_volume', 'warning', 10, n, n < 100),
    ('short_span', 'info', 5, span, span < 7),
    ('dominant_item', 'info', 0, commonest, 2 * commonest > n),
    ('unsold_items', 'info', 0, unsold, unsold > 0.3 * menu_size)
) AS checks (check_name, severity, penalty, measure, found)
WHERE found
