SELECT site_id, item_name, issue, category, severity, impact::DOUBLE AS impact FROM issues WHERE kind = 'opportunity'
