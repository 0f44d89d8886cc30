-- Every item under the three price scenarios, at an elasticity of -1.
SELECT
    site_id, item_name, scenario, selected, revenue, gp_after_waste,
    price * if(selected, factor, 1) AS new_price,
    round_even(units_sold / if(selected AND price <> 0, factor, 1), 0)::BIGINT AS new_units,
    if(units_sold > 0, round_even(round(new_units * waste_qty / units_sold, 9), 0)::BIGINT, waste_qty) AS new_waste_qty,
    new_units * new_price AS new_revenue,
    new_units * (new_price - cost::DECIMAL(38, 8)) - new_waste_qty * cost AS new_gp
FROM items, LATERAL (VALUES
    ('A_premium_up_8', 1.08, menu_class = 'Star' OR contains(tags, 'Strategic Anchor')),
    ('B_puzzles_down_10', 0.90, menu_class = 'Puzzle'),
    ('C_mains_up_5', 1.05, category ILIKE '%main%')
) AS scenarios (scenario, factor, selected)
