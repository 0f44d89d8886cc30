SELECT
    site_id, item_name, currency,
    count(*) OVER peers AS peer_count,
    median(price::DOUBLE) OVER peers AS peer_median_price,
    median(gp_pct) OVER peers AS peer_median_gp_pct,
    price / peer_median_price AS price_index,
    avg((menu_class = 'Star')::INT) OVER peers AS peer_star_share
FROM items JOIN venues USING (site_id)
WHERE price > 0 AND currency IS NOT NULL
WINDOW peers AS (PARTITION BY currency, item_name)
QUALIFY peer_count > 1
