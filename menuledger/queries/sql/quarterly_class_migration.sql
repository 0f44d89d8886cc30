WITH sold AS (
    SELECT site_id, item_name, date_trunc('quarter', order_time) AS start, sum(qty) AS units FROM sales GROUP BY ALL
),
listed AS (
    SELECT site_id, item_name, start, tier, high_margin, coalesce(units, 0)::BIGINT AS units_sold
    FROM items JOIN (SELECT DISTINCT site_id, start FROM sold) USING (site_id)
    LEFT JOIN sold USING (site_id, item_name, start)
),
classed AS (
    SELECT *, if(
        units_sold >= cutoffs[tier] - 1e-6, if(high_margin, 'Star', 'Plowhorse'), if(high_margin, 'Puzzle', 'Dog')
    ) AS menu_class
    FROM listed JOIN (
        SELECT site_id, start, quantile_cont(units_sold, [0.7, 0.6, 0.5]) AS cutoffs FROM listed GROUP BY ALL
    ) USING (site_id, start)
)
SELECT
    this.site_id, this.item_name, printf('%04d-Q%d', year(this.start), quarter(this.start)) AS year_quarter,
    this.units_sold, this.menu_class, earlier.menu_class AS previous_class,
    coalesce(earlier.menu_class <> this.menu_class, false) AS migrated
FROM classed AS this
LEFT JOIN classed AS earlier
    ON earlier.site_id = this.site_id AND earlier.item_name = this.item_name
        AND earlier.start = this.start - INTERVAL 3 MONTH
