SELECT
    site_id, item_name, units_sold, gp_pct,
    [0.7, 0.6, 0.5][tier]::DOUBLE AS cutoff_quantile,
    units_at[tier] AS volume_cutoff, margin_at[tier] AS margin_cutoff,
    median_units, margin_at[3] AS median_gp_pct, menu_class
FROM items
