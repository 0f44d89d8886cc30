SELECT
    site_id, venue_name, uplift_high,
    coalesce(string_agg(insight_id, '|' ORDER BY ordinal) FILTER (kind = 'opportunity'), '') AS opportunity_ids,
    coalesce(string_agg(insight_id, '|' ORDER BY ordinal) FILTER (kind = 'risk'), '') AS risk_ids
FROM venues JOIN profit_projection USING (site_id) LEFT JOIN insights USING (site_id)
GROUP BY ALL
