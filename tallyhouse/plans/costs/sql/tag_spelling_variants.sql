WITH spellings AS (
    SELECT tag, spelling, count(*) AS line_items, sum(dollars)::DECIMAL(28, 2) AS amount,
        translate(
            regexp_replace(spelling, '[-_\t-\r\x{85}\pZ]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS normal_form
    FROM (
        SELECT dollars, unnest(['app', 'env', 'owner', 'costcenter']) AS tag,
            unnest([app, env, "owner", costcenter]) AS spelling
        FROM ledger_lines
    )
    GROUP BY tag, spelling
)
SELECT tag, spelling, normal_form,
    first(spelling) OVER (PARTITION BY tag, normal_form ORDER BY line_items DESC, spelling) AS preferred_spelling,
    line_items, amount
FROM spellings
WHERE normal_form <> ''
QUALIFY count(*) OVER (PARTITION BY tag, normal_form) > 1
