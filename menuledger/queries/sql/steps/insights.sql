SELECT
    site_id, item_name, issue, kind,
    issue || '_' || left(regexp_replace(replace(lower(item_name), ' ', '_'), '[()]', '', 'g'), 30) AS insight_id,
    CASE WHEN impact > 0 THEN 0.5 * impact WHEN about_price THEN uplift_low ELSE 0 END AS impact_low,
    CASE WHEN impact > 0 THEN 1.5 * impact WHEN about_price THEN uplift_high ELSE 0 END AS impact_high,
    strength, urgency,
    [issue, lower(category), lower(menu_class)] AS tags,
    row_number() OVER (
        PARTITION BY site_id, kind
        ORDER BY if(kind = 'risk', strength, round(impact_high, 9)) DESC, gross_profit DESC, item_name, strength DESC
    )::INT AS ordinal
FROM (SELECT *, issue IN ('underpriced_high_performer', 'high_volume_strong_margin') AS about_price FROM issues)
JOIN margin_uplift_range USING (site_id, item_name)
