SELECT
    currency, category, len(prices) AS line_count,
    prices[ceil(0.5 * line_count)::BIGINT] AS p50,
    prices[ceil(0.9 * line_count)::BIGINT] AS p90,
    prices[ceil(0.99 * line_count)::BIGINT] AS p99,
    1.5 * p99 AS suspicious_above
FROM (
    SELECT currency, labels.category, list(price ORDER BY price) AS prices
    FROM prepare_sales JOIN venues USING (site_id) JOIN category_labels AS labels ON raw = prepare_sales.category
    WHERE price > 0 AND currency IS NOT NULL GROUP BY ALL
)
