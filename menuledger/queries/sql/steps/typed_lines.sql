SELECT
    line_id, site_id, order_id, staff_id, received_at, order_time,
    coalesce(item_name, '') AS raw_name,
    regexp_replace(raw_name, $PADDING, '', 'g') AS item_name,
    try_cast(regexp_extract(qty, $NUMBER) AS DECIMAL(18, 9)) AS raw_qty,
    coalesce(trunc(raw_qty), 0)::BIGINT AS qty
FROM order_lines LEFT JOIN readable_times ON raw = order_datetime
