WITH centers AS (
    SELECT usage_month, app, costcenter, sum(cents) AS own,
        CASE WHEN costcenter IS NOT NULL AND sum(cents) > 0 THEN sum(cents) END AS weight
    FROM ledger_lines
    GROUP BY usage_month, app, costcenter
),
pooled AS (
    SELECT *, sum(weight) OVER pool AS weights, coalesce(sum(own) FILTER (costcenter IS NULL) OVER pool, 0) AS untagged
    FROM centers
    WINDOW pool AS (PARTITION BY usage_month, app)
),
shared AS (
    SELECT *, CASE WHEN costcenter IS NULL THEN 0 ELSE own END AS direct_cents,
        CASE WHEN costcenter IS NULL THEN own WHEN weight IS NULL THEN 0 ELSE sign(untagged) * (
            abs(untagged) * weight // weights + (
                row_number() OVER (pool ORDER BY abs(untagged) * weight % weights DESC NULLS LAST, costcenter)
                <= abs(untagged) - sum(abs(untagged) * weight // weights) OVER pool
            )::INT
        ) END AS shared_cents
    FROM pooled
    WHERE costcenter IS NOT NULL OR weights IS NULL
    WINDOW pool AS (PARTITION BY usage_month, app)
)
SELECT usage_month, app AS tag_app, costcenter AS tag_costcenter,
    (direct_cents::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS direct_amount,
    (shared_cents::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS shared_amount,
    (direct_amount + shared_amount)::DECIMAL(28, 2) AS charged
FROM shared
