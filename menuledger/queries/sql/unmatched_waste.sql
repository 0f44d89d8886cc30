SELECT
    site_id, item_name, record_count, waste_qty,
    record_count / site_records AS record_share,
    sum(record_count) OVER (PARTITION BY site_id) / site_records AS site_unmatched_share
FROM (
    SELECT site_id, item_name, count(*) AS record_count, sum(waste_qty)::DOUBLE AS waste_qty
    FROM waste WHERE item_id IS NULL GROUP BY ALL
)
JOIN (SELECT site_id, count(*) AS site_records FROM waste GROUP BY ALL) USING (site_id)
