-- Every waste record, beside its menu item if it has one.
SELECT waste_id, site_id, item_name, item_id, waste_qty, waste_qty * cost AS waste_cost
FROM (
    SELECT
        waste_id, site_id,
        regexp_replace(coalesce(item_name, ''), $PADDING, '', 'g') AS item_name,
        coalesce(try_cast(regexp_extract(waste_qty, $NUMBER) AS DECIMAL(15, 6)), 0) AS waste_qty
    FROM waste_log
) LEFT JOIN menu USING (site_id, item_name)
