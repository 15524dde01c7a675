WITH ownerless AS (
    SELECT app, usage_date, count(*) AS line_items, sum(dollars)::DECIMAL(28, 2) AS amount
    FROM ledger_lines
    WHERE app IS NOT NULL AND usage_date IS NOT NULL AND "owner" IS NULL
    GROUP BY ALL
),
owned AS (
    SELECT app, usage_date AS source_date, "owner" AS proposed_owner
    FROM ledger_lines
    WHERE usage_date IS NOT NULL AND "owner" IS NOT NULL
    GROUP BY app, usage_date, "owner"
    QUALIFY row_number() OVER (PARTITION BY app, usage_date ORDER BY count(*) DESC, "owner") = 1
)
SELECT ownerless.app AS tag_app, usage_date, line_items, amount, source_date, proposed_owner
FROM ownerless ASOF LEFT JOIN owned ON owned.app = ownerless.app AND source_date <= usage_date
