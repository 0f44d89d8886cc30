SELECT
    pos_row_id, site_id, item, category, order_date,
    coalesce(p, (t / nullif(q, 0))::DECIMAL(38, 11)) AS price,
    coalesce(q, (t / nullif(p, 0))::DECIMAL(38, 11)) AS quantity,
    coalesce(t, p::DECIMAL(38, 6) * q) AS order_total,
    CASE
        WHEN p IS NULL AND t IS NOT NULL AND q <> 0 THEN 'price'
        WHEN q IS NULL AND t IS NOT NULL AND p <> 0 THEN 'quantity'
        WHEN t IS NULL AND p IS NOT NULL AND q IS NOT NULL THEN 'order_total'
    END AS repaired
FROM (
    SELECT
        *,
        try_cast(regexp_extract(price, $NUMBER) AS DECIMAL(15, 6)) AS p,
        try_cast(regexp_extract(quantity, $NUMBER) AS DECIMAL(15, 6)) AS q,
        try_cast(regexp_extract(order_total, $NUMBER) AS DECIMAL(15, 6)) AS t
    FROM pos_export
)
