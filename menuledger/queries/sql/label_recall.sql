WITH found (site_id, item_name, label) AS (
    SELECT site_id, item_name, lower(menu_class) FROM items
    UNION SELECT site_id, item_name, 'high_waste' FROM items WHERE contains(tags, 'High Waste Risk')
    UNION SELECT site_id, item_name, 'opportunity' FROM item_opportunities
),
marks (label, pass_mark) AS (VALUES ('star', 0.7), ('dog', 0.5), ('high_waste', 0.6), ('opportunity', 0.6)),
counts AS (
    SELECT
        site_id, label, count(item_name) AS expected, count(hit) AS detected,
        detected / nullif(expected, 0) AS recall, detected >= pass_mark * expected AS passed
    FROM (SELECT DISTINCT site_id, marks.* FROM item_labels, marks)
    LEFT JOIN expected_dishes USING (site_id, label)
    LEFT JOIN (SELECT *, true AS hit FROM found) USING (site_id, item_name, label)
    GROUP BY site_id, label, pass_mark
)
SELECT *, bool_and(passed) OVER (PARTITION BY site_id) AS all_passed FROM counts
