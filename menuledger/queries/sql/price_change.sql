SELECT
    site_id, item_name, selected, new_price::DOUBLE AS new_price, new_units, new_waste_qty::DOUBLE AS new_waste_qty,
    new_revenue::DOUBLE AS new_revenue, new_gp::DOUBLE AS new_gp_after_waste
FROM repriced_items WHERE scenario = 'A_premium_up_8'
