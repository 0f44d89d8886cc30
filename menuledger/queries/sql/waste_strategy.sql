SELECT
    site_id,
    count(*) FILTER (kind = 'risk') AS waste_risks,
    count(*) FILTER (kind = 'opportunity') AS waste_opportunities,
    sum(if(kind = 'opportunity', impact_high, 0)) AS potential_saving,
    coalesce(string_agg(item_name, '|' ORDER BY place) FILTER (kind = 'risk' AND place <= 5), '') AS risk_items,
    coalesce(string_agg(item_name, '|' ORDER BY place) FILTER (kind = 'opportunity' AND place <= 5), '')
        AS opportunity_items
FROM topline_summary
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY site_id, kind ORDER BY ordinal) AS place
    FROM insights WHERE list_has_any(tags, ['waste', 'high_waste_ratio', 'avoidable_waste'])
) USING (site_id)
GROUP BY site_id
