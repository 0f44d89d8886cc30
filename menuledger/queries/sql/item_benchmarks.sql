SELECT
    site_id, item_name, category,
    if(site_gp > 0, gross_profit / site_gp, 0) AS margin_contribution_pct,
    if(site_waste > 0, waste_cost / site_waste, 0) AS waste_contribution_pct,
    cat_avg_gp_pct, cat_gp_pct, cat_margin AS cat_gp_pct_after_waste, gap AS gp_vs_cat_pct_points
FROM items
