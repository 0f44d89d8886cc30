SELECT
    site_id, ordinal, item_name, units_sold, waste_cost::DOUBLE AS waste_cost, gp_after_waste::DOUBLE AS gp_after_waste,
    sum(waste_cost) OVER (PARTITION BY site_id)::DOUBLE AS top_waste_cost,
    if(site_waste > 0, top_waste_cost / site_waste, 0) AS top_waste_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY waste_cost DESC, item_name)::INT AS ordinal
    FROM items QUALIFY ordinal <= 10
)
