WITH facts AS (
    SELECT
        *,
        (SELECT count(*) FROM menu WHERE site_id = v.site_id AND price <= 0) AS free,
        (SELECT count(*) FROM menu WHERE site_id = v.site_id AND cost > price AND price > 0) AS losing,
        (SELECT count(*) FROM sales WHERE site_id = v.site_id AND item_id IS NULL) AS orphans,
        (SELECT count(*) FROM load_waste WHERE site_id = v.site_id) AS records
    FROM validation_summary AS v
)
SELECT site_id, check_name, severity, measure
FROM facts, LATERAL (VALUES
    ('empty_menu', 'error', item_count = 0, 0),
    ('nonpositive_price', 'warning', free > 0, free),
    ('negative_gp', 'warning', losing > 0, losing),
    ('empty_sales', 'error', item_count > 0 AND line_count = 0, 0),
    ('few_lines', if(line_count < 100, 'warning', 'info'), valid AND line_count < 500, line_count),
    ('short_span', 'warning', valid AND span_days < 30, span_days),
    ('orphan_lines', 'warning', valid AND orphans > 0, orphans),
    ('no_waste', 'info', valid AND records = 0, 0),
    ('no_mains', 'warning', valid AND categories NOT ILIKE '%main%', 0)
) AS checks (check_name, severity, found, measure)
WHERE found
