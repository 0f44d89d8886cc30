WITH statuses AS (
    SELECT
        site_id,
        CASE WHEN gate IS NOT NULL THEN 'rejected' WHEN check_name IS NOT NULL THEN 'invalid'
            ELSE 'analysed' END AS status,
        coalesce(gate, check_name) AS reason
    FROM venues
    LEFT JOIN (SELECT site_id, arg_min(gate, ordinal) AS gate FROM load_gates WHERE NOT passed GROUP BY ALL)
        USING (site_id)
    LEFT JOIN (SELECT site_id, check_name FROM validate_inputs WHERE severity = 'error') USING (site_id)
),
results AS (
    SELECT
        site_id, 'analysed' AS status, total_revenue, total_gp_after_waste, t.days_of_data,
        (SELECT count(*) FROM items WHERE site_id = t.site_id AND menu_class = 'Star') AS stars,
        (SELECT count(*) FROM items WHERE site_id = t.site_id AND menu_class = 'Dog') AS dogs,
        (
            SELECT first(scenario ORDER BY delta_gp_after_waste DESC, scenario) FROM scenario_suite
            WHERE site_id = t.site_id
        ) AS best_scenario,
        opportunities, risks, reliability
    FROM topline_summary AS t JOIN profit_projection USING (site_id)
)
SELECT * FROM statuses LEFT JOIN results USING (site_id, status)
