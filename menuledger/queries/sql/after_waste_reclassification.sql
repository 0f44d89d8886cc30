SELECT
    site_id, item_name, gp_pct_after_waste, net_margin_at[tier] AS margin_cutoff_after_waste, menu_class,
    if(high_volume, if(high_net, 'Star', 'Plowhorse'), if(high_net, 'Puzzle', 'Dog')) AS class_after_waste,
    CASE WHEN high_net = high_margin THEN 'same' WHEN high_net THEN 'up' ELSE 'down' END AS shift
FROM (SELECT *, gp_pct_after_waste >= net_margin_at[tier] - $TINY AS high_net FROM items)
