SELECT
    site_id, item_name, category, price, cost,
    row_number() OVER (PARTITION BY site_id ORDER BY menu_row_id) AS item_id,
    round_even(price - cost, 2) AS unit_gp,
    if(price > 0, unit_gp / price, 0) AS gp_pct
FROM (
    SELECT * FROM usable_menu QUALIFY row_number() OVER (PARTITION BY site_id, item_name ORDER BY menu_row_id) = 1
)
