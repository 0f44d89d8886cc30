SELECT
    menu_row_id, site_id, labels.category, match_type,
    regexp_replace(coalesce(item_name, ''), $PADDING, '', 'g') AS item_name,
    try_cast(regexp_extract(regexp_replace(sell_price, $CURRENCY, '', 'g'), $NUMBER) AS DECIMAL(15, 6))::DECIMAL(38, 6)
        AS price,
    try_cast(regexp_extract(regexp_replace(cost_per_unit, $CURRENCY, '', 'g'), $NUMBER)
        AS DECIMAL(15, 6))::DECIMAL(38, 6)
        AS cost
FROM menu_rows JOIN category_labels AS labels ON raw = coalesce(menu_rows.category, '')
