SELECT
    site_id, item_name, category, price::DOUBLE AS sell_price,
    avg((units_sold = 0)::INT) OVER (PARTITION BY site_id) AS site_unsold_share
FROM performance QUALIFY units_sold = 0
