WITH sold AS (
    SELECT
        site_id, item_name, units_sold,
        if(price > 0, round_even((100 * (price - cost) / price)::DECIMAL(38, 10), 1), 0)::DOUBLE AS margin_pct
    FROM performance WHERE units_sold > 0
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY site_id ORDER BY units_sold) AS volume_place,
        row_number() OVER (PARTITION BY site_id ORDER BY margin_pct) AS margin_place,
        count(*) OVER (PARTITION BY site_id) AS n
    FROM sold
)
SELECT
    site_id, item_name, units_sold, margin_pct,
    avg(volume_place) OVER (PARTITION BY site_id, units_sold) / n AS volume_rank,
    avg(margin_place) OVER (PARTITION BY site_id, margin_pct) / n AS margin_rank,
    if(volume_rank >= 0.5, if(margin_rank >= 0.5, 'Star', 'Plowhorse'), if(margin_rank >= 0.5, 'Puzzle', 'Dog'))
        AS quadrant,
    volume_rank < 0.3 AS slow_seller
FROM placed
