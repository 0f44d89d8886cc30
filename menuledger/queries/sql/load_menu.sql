SELECT
    site_id, item_name, item_id, category,
    price::DOUBLE AS sell_price, cost::DOUBLE AS cost_per_unit, unit_gp::DOUBLE AS gp_per_unit,
    gp_pct, if(price > 0, cost / price, 0) AS cost_pct
FROM menu
