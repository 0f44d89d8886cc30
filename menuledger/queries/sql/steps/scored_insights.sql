SELECT
    site_id, item_name, issue, kind, insight_id, impact_low, impact_high, strength, urgency,
    score AS confidence, array_to_string(tags, ',') AS tags, ordinal
FROM insights JOIN reliability_score USING (site_id)
