WITH findings AS (
    SELECT *, 'menu' AS source FROM diagnose_menu
    UNION ALL SELECT *, 'sales' FROM diagnose_sales
    UNION ALL SELECT *, 'waste' FROM diagnose_waste
),
sizes AS (
    SELECT
        site_id,
        (SELECT count(*) FROM menu_rows WHERE site_id = v.site_id) AS n_menu,
        (SELECT count(*) FROM order_lines WHERE site_id = v.site_id) AS n_lines,
        (SELECT count(*) FROM waste_log WHERE site_id = v.site_id) AS n_waste
    FROM venues AS v
)
SELECT
    site_id,
    100 - sum(if(source = 'menu', penalty, 0)) AS menu_score,
    100 - sum(if(source = 'sales', penalty, 0)) AS sales_score,
    if(n_waste > 0, 100 - sum(if(source = 'waste', penalty, 0)), NULL) AS waste_score,
    round((4 * menu_score + 5 * sales_score + coalesce(waste_score, 0)) / if(n_waste > 0, 10, 9), 10) AS score,
    count(*) FILTER (severity = 'critical') AS criticals,
    count(*) FILTER (severity = 'error') AS errors,
    count(*) FILTER (severity = 'warning') AS warnings,
    count(*) FILTER (severity = 'info') AS infos,
    CASE
        WHEN score >= 90 THEN 'excellent' WHEN score >= 75 THEN 'good' WHEN score >= 60 THEN 'acceptable'
        WHEN score >= 40 THEN 'poor' ELSE 'critical'
    END AS health_level,
    CASE WHEN score >= 85 AND n_lines > 1000 THEN 'high' WHEN score >= 70 AND n_lines > 100 THEN 'medium' ELSE 'low' END
        AS reliability,
    criticals = 0 AND errors < 3 AS safe_to_proceed,
    safe_to_proceed AND score >= 60 AS passed,
    concat_ws(
        ',', if(n_menu = 0, 'empty_menu', NULL),
        CASE WHEN n_lines = 0 THEN 'empty_sales' WHEN n_lines < 10 THEN 'few_sales' END
    ) AS basic_issues
FROM sizes LEFT JOIN findings USING (site_id)
GROUP BY site_id, n_menu, n_lines, n_waste
