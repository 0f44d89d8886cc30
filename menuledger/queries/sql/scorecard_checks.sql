SELECT
    site_id, check_name, value,
    CASE WHEN holds OR advisory THEN 'passed' WHEN NOT holds THEN 'failed' ELSE 'skipped' END AS outcome,
    coalesce(NOT holds, advisory) AS flagged
FROM validation_scorecard, LATERAL (VALUES
    ('star_recall', star_recall, star_recall >= 0.5, false),
    ('dog_recall', dog_recall, dog_recall >= 0.3, false),
    ('waste_recall', waste_recall, waste_recall >= 0.5, false),
    ('mean_margin_pct', mean_margin_pct, mean_margin_pct BETWEEN 40 AND 80, false),
    ('waste_impact_pct', waste_impact_pct, waste_impact_pct > 0 AND waste_impact_pct < 20 - $TINY, true)
) AS checks (check_name, value, holds, advisory)
