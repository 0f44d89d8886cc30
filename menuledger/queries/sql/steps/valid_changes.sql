SELECT DISTINCT *, round_even(price - cost, 2) AS unit_gp
FROM (
    SELECT
        change_id, site_id, change_type, effective_at, labels.category,
        regexp_replace(item_name, $PADDING, '', 'g') AS item_name,
        try_cast(regexp_extract(regexp_replace(sell_price, $CURRENCY, '', 'g'), $NUMBER) AS DECIMAL(15, 6)) AS price,
        try_cast(regexp_extract(regexp_replace(cost_per_unit, $CURRENCY, '', 'g'), $NUMBER) AS DECIMAL(15, 6)) AS cost
    FROM menu_changes JOIN category_labels AS labels ON raw = coalesce(menu_changes.category, '')
)
WHERE effective_at IS NOT NULL AND item_name <> ''
    AND (change_type = 'delete' OR (change_type = 'upsert' AND price IS NOT NULL AND cost IS NOT NULL))
