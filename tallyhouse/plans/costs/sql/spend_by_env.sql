WITH envs AS (
    SELECT tag_env, sum(dollars)::DECIMAL(28, 2) AS total_spend, count(amount) AS line_items, sum(cents) AS cents
    FROM ledger_lines
    WHERE tag_env IS NOT NULL
    GROUP BY tag_env
)
SELECT tag_env, total_spend, line_items, round(1000 * cents / nullif(sum(cents) OVER (), 0)) / 10 AS pct,
    round(10 * (SELECT cents FROM envs WHERE tag_env = 'prod')
        / (SELECT nullif(cents, 0) FROM envs WHERE tag_env = 'dev')) / 10 AS prod_dev_ratio
FROM envs
