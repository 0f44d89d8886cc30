-- Item performance with classes, benchmarks and tags.
WITH sites AS (
    SELECT
        site_id,
        CASE WHEN count(*) < 30 THEN 1 WHEN count(*) < 80 THEN 2 ELSE 3 END AS tier,
        quantile_cont(units_sold, [0.7, 0.6, 0.5, 0.4, 0.3]) AS units_at,
        quantile_cont(gp_pct, [0.7, 0.6, 0.5]) AS margin_at,
        quantile_cont(gp_pct_after_waste, [0.7, 0.6, 0.5, 0.4]) AS net_margin_at,
        quantile_cont(price::DOUBLE, 0.8) AS price_q80,
        quantile_cont(waste_cost::DOUBLE, 0.8) AS waste_q80,
        sum(revenue) AS site_revenue,
        sum(gross_profit) AS site_gp,
        sum(waste_cost) AS site_waste,
        if(site_revenue > 0, sum(gp_after_waste) / site_revenue, 0) AS site_margin
    FROM performance GROUP BY site_id
),
sections AS (
    SELECT
        site_id, category,
        avg(gp_pct) AS cat_avg_gp_pct,
        sum(revenue) AS cat_revenue,
        if(cat_revenue > 0, sum(gross_profit) / cat_revenue, 0) AS cat_gp_pct,
        if(cat_revenue > 0, sum(gp_after_waste) / cat_revenue, 0) AS cat_margin
    FROM performance GROUP BY site_id, category
)
SELECT
    *,
    units_at[3] AS median_units,
    units_sold >= units_at[tier] - 1e-6 AS high_volume,
    gp_pct >= margin_at[tier] - $TINY AS high_margin,
    if(high_volume, if(high_margin, 'Star', 'Plowhorse'), if(high_margin, 'Puzzle', 'Dog')) AS menu_class,
    (gp_pct - cat_avg_gp_pct) * 100 AS gap,
    concat_ws(
        ', ',
        if(price > price_q80 + 1e-9 AND gp_pct > margin_at[3] + $TINY, 'Strategic Anchor', NULL),
        if(gap > 3 + $TINY AND high_volume, 'Underpriced Driver', NULL),
        if(units_sold < units_at[5] - 1e-6 AND gap < 1 - $TINY, 'Overpriced Risk', NULL),
        if(gap > 5 + $TINY AND units_sold < units_at[4] - 1e-6, 'Premium Opportunity', NULL),
        if(waste_cost > 0.15 * greatest(gross_profit, 1), 'High Waste Risk', NULL),
        if(waste_cost > waste_q80 + 1e-9, 'Top Waste Contributor', NULL)
    ) AS tags
FROM performance JOIN sites USING (site_id) JOIN sections USING (site_id, category)
