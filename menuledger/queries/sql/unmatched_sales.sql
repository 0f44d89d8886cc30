SELECT
    site_id, item_name,
    row_number() OVER (PARTITION BY site_id ORDER BY line_count DESC, item_name)::INT AS ordinal,
    line_count,
    sum(line_count) OVER (PARTITION BY site_id)::BIGINT AS site_unmatched_lines,
    count(*) OVER (PARTITION BY site_id) AS site_unmatched_names,
    site_unmatched_lines / site_lines AS site_unmatched_share
FROM (SELECT site_id, item_name, count(*) AS line_count FROM sales WHERE item_id IS NULL GROUP BY ALL)
JOIN (SELECT site_id, count(*) AS site_lines FROM sales GROUP BY ALL) USING (site_id)
QUALIFY ordinal <= 10
