WITH margins AS (
    SELECT
        *,
        gp_pct_after_waste AS m,
        high_volume AND m >= greatest(cat_margin, site_margin) + 0.03 - $TINY AS underpriced
    FROM items
)
SELECT *
FROM margins, LATERAL (VALUES
    ('negative_gp_after_waste', 'risk', 'critical', 95, 'high', gp_after_waste < 0, -gp_after_waste),
    ('high_waste_ratio', 'risk', 'high', 85, 'high',
        gp_after_waste >= 0 AND gross_profit > 0 AND waste_cost > 0.2 * gross_profit, 0.5 * waste_cost),
    ('overpriced_low_volume', 'risk', 'medium', 70, 'medium',
        menu_class IN ('Puzzle', 'Dog') AND units_sold < median_units AND m <= cat_margin + 0.01 + $TINY,
        0.02 * revenue),
    ('underperformer', 'risk', 'medium', 60, 'low',
        units_sold < 0.3 * median_units - 1e-6 AND m < cat_margin - 0.05 - $TINY AND revenue > 0,
        if(gp_after_waste < 0, -gp_after_waste, 0.01 * revenue)),
    ('underpriced_high_performer', 'opportunity', 'high', 80, 'medium', underpriced, 0.03 * revenue),
    ('avoidable_waste', 'opportunity', 'medium', 75, 'medium',
        gross_profit > 0 AND waste_cost > 0.1 * gross_profit AND waste_cost <= 0.3 * gross_profit, 0.4 * waste_cost),
    ('high_volume_strong_margin', 'opportunity', 'medium', 70, 'low',
        NOT underpriced AND units_sold >= 1.5 * median_units AND m >= site_margin + 0.05 - $TINY, 0.02 * revenue)
) AS rules (issue, kind, severity, strength, urgency, met, impact)
WHERE met
