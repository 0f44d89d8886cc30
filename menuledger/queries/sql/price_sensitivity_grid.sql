WITH points AS (
    SELECT
        *,
        if(units_sold = 0 OR sell_price = 0, 1, 1 + change_pct / 100) AS f,
        pow(f, elasticity) AS v
    FROM item_performance,
        (SELECT unnest(range(-30, 31, 5))::INT AS change_pct),
        (VALUES ('inelastic', -0.3), ('unit', -1), ('elastic', -2)) AS demands (demand, elasticity)
),
totals AS (
    SELECT
        site_id, category, demand, change_pct,
        sum(v * units_sold * f * sell_price) AS scenario_revenue,
        sum(v * (units_sold * (f * sell_price - cost_per_unit) - waste_cost)) AS scenario_gp_after_waste
    FROM points GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY site_id, category, demand ORDER BY round(scenario_gp_after_waste, 7) DESC, abs(change_pct), change_pct
) = 1 AS is_best
FROM totals
