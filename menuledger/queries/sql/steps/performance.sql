SELECT
    menu.*,
    coalesce(sold.units, 0)::BIGINT AS units_sold,
    coalesce(wasted.portions, 0) AS waste_qty,
    coalesce(wasted.amount, 0) AS waste_cost,
    units_sold * price AS revenue,
    units_sold * unit_gp AS gross_profit,
    gross_profit - waste_cost AS gp_after_waste,
    if(revenue > 0, gp_after_waste / revenue, 0) AS gp_pct_after_waste
FROM menu
LEFT JOIN (SELECT site_id, item_name, sum(qty) AS units FROM sales GROUP BY ALL) AS sold USING (site_id, item_name)
LEFT JOIN (
    SELECT site_id, item_name, sum(waste_qty) AS portions, sum(waste_cost) AS amount FROM waste GROUP BY ALL
) AS wasted USING (site_id, item_name)
