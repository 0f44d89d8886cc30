SELECT
    site_id, row_number() OVER (PARTITION BY site_id ORDER BY part, place, subject)::INT AS ordinal,
    section, rule_name, subject, metric
FROM (
    SELECT site_id, 1 AS part, ordinal AS place, 'protect' AS section, rule_name, subject, metric
    FROM opportunity_shortlist WHERE ordinal <= 5
    UNION ALL SELECT site_id, 2, ordinal, 'fix', rule_name, subject, metric FROM risk_shortlist WHERE ordinal <= 3
    UNION ALL SELECT site_id, 3, 0, 'test', 'scenario', scenario, delta_gp_after_waste FROM scenario_suite
)
