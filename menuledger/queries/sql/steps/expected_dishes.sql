-- The distinct dishes that carry each hand-given label.
SELECT DISTINCT site_id, regexp_replace(item_labels.item_name, $PADDING, '', 'g') AS item_name, label
FROM item_labels, LATERAL (VALUES
    ('star', expected_quadrant = 'Star'),
    ('dog', expected_quadrant = 'Dog'),
    ('high_waste', list_contains(tags, 'high_waste_risk')),
    ('opportunity', is_opportunity)
) AS given (label, says)
WHERE says AND regexp_replace(item_labels.item_name, $PADDING, '', 'g') <> ''
