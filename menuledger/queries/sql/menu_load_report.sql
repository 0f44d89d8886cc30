SELECT
    site_id,
    count(*) AS raw_rows,
    count(DISTINCT item_name) FILTER (price + cost IS NOT NULL AND item_name <> '') AS loaded_items,
    count(*) FILTER (price IS NULL) AS unreadable_price,
    count(price) FILTER (cost IS NULL) AS unreadable_cost,
    count(price + cost) FILTER (item_name = '') AS blank_name,
    raw_rows - loaded_items - unreadable_price - unreadable_cost - blank_name AS repeated_name
FROM typed_menu GROUP BY site_id
