SELECT site_id, kind, ordinal, item_name, issue, impact_low, impact_high, strength, urgency FROM insights
WHERE ordinal <= 10
