SELECT
    pos_row_id, site_id, order_time, item AS item_name, category,
    round_even(quantity, 0)::BIGINT AS qty,
    price AS exact_price,
    round_even(price, 2) AS price
FROM repaired_export JOIN readable_times ON raw = order_date
WHERE price IS NOT NULL AND quantity IS NOT NULL
    AND lower(regexp_replace(item, $PADDING, '', 'g')) NOT IN ('', 'nan')
    AND lower(regexp_replace(category, $PADDING, '', 'g')) NOT IN ('', 'nan')
