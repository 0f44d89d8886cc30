WITH dishes AS (
    SELECT
        site_id, regexp_replace(item_name, $PADDING, '', 'g') AS item_name, labels.category,
        sell_price, cost_per_unit, gp_per_unit, units_sold, if(sell_price > 0, gp_per_unit / sell_price, 0) AS margin
    FROM menu_from_median_price AS derived
    JOIN (
        SELECT site_id, item_name, category, sum(greatest(qty, 0))::BIGINT AS units_sold FROM till_sales GROUP BY ALL
    ) USING (site_id, item_name, category)
    JOIN category_labels AS labels ON raw = derived.category
),
accepted AS (
    SELECT
        site_id,
        CASE WHEN count(*) < 30 THEN 1 WHEN count(*) < 80 THEN 2 ELSE 3 END AS tier,
        quantile_cont(units_sold, [0.7, 0.6, 0.5])[tier] - 1e-6 AS volume_cutoff,
        quantile_cont(margin, [0.7, 0.6, 0.5])[tier] - $TINY AS margin_cutoff
    FROM dishes GROUP BY site_id HAVING count(*) = count(DISTINCT item_name)
)
SELECT
    site_id, item_name, category, sell_price, cost_per_unit, units_sold,
    units_sold * sell_price AS revenue, units_sold * gp_per_unit AS gross_profit,
    units_sold >= volume_cutoff AS is_high_volume,
    if(margin >= margin_cutoff, if(is_high_volume, 'Star', 'Puzzle'), if(is_high_volume, 'Plowhorse', 'Dog'))
        AS menu_class
FROM dishes JOIN accepted USING (site_id)
