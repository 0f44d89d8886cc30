-- The standard form of every category label in the data.
WITH RECURSIVE
labels AS (
    SELECT raw, lower(regexp_replace(raw, $PADDING, '', 'g')) AS label
    FROM (
        SELECT coalesce(category, '') AS raw FROM menu_rows
        UNION SELECT coalesce(category, '') FROM menu_changes
        UNION SELECT coalesce(category, '') FROM pos_export
    )
),
aliases AS (
    SELECT course, unnest(names) AS alias
    FROM (VALUES
        ('Starters', ['starter', 'starters', 'appetizer', 'appetizers']),
        ('Mains', ['main', 'mains', 'main dish', 'main dishes', 'entree', 'entrees']),
        ('Desserts', ['dessert', 'desserts', 'sweet', 'sweets']),
        ('Sides', ['side', 'sides', 'side dish', 'side dishes']),
        ('Drinks', ['drink', 'drinks', 'beverage', 'beverages'])
    ) AS courses (course, names)
),
-- Ratcliff-Obershelp: take the longest common block, then go on to its left and to its right.
-- Both halves carry the block's length, so their sum is twice the matched characters.
pieces (label, alias, a, b, matched) AS (
    SELECT DISTINCT label, alias, alias, label, 0::BIGINT FROM labels, aliases
    UNION ALL
    SELECT
        label, alias,
        unnest([left(a, instr(a, block) - 1), substr(a, instr(a, block) + length(block))]),
        unnest([left(b, instr(b, block) - 1), substr(b, instr(b, block) + length(block))]),
        length(block)
    FROM (
        SELECT *, list_filter(
            flatten([[substr(a, i, n) FOR i IN range(1, length(a) - n + 2)] FOR n IN range(length(a), 0, -1)]),
            lambda piece: contains(b, piece)
        )[1] AS block
        FROM pieces
    )
    WHERE block IS NOT NULL
),
closest AS (
    SELECT label, alias, course, sum(matched) / (length(label) + length(alias)) AS similarity
    FROM pieces JOIN aliases USING (alias)
    GROUP BY label, alias, course
    HAVING similarity >= 0.8
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY similarity DESC, alias DESC) = 1
)
SELECT
    raw,
    CASE WHEN label = '' THEN 'Uncategorized' ELSE coalesce(course, array_to_string(
        [upper(left(run, 1)) || substr(run, 2) FOR run IN regexp_extract_all(label, '\p{Ll}+|\P{Ll}+')], ''
    )) END AS category,
    CASE WHEN label = '' THEN 'blank' WHEN alias = label THEN 'alias' WHEN alias IS NULL THEN 'kept' ELSE 'fuzzy' END
        AS match_type
FROM labels LEFT JOIN closest USING (label)
