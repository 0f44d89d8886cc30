WITH deciding AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY site_id, item_name ORDER BY effective_at DESC, change_id DESC) = 1
)
SELECT site_id, item_name, category, sell_price, cost_per_unit, gp_per_unit, NULL::BIGINT AS last_change_id
FROM load_menu ANTI JOIN deciding USING (site_id, item_name)
UNION ALL
SELECT site_id, item_name, category, price, cost, unit_gp, change_id FROM deciding WHERE change_type = 'upsert'
