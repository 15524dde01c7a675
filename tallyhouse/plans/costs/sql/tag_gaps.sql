SELECT tag, service, usage_type, tag_env, count(*) AS line_items, sum(dollars)::DECIMAL(28, 2) AS amount
FROM (
    SELECT *, unnest(['app', 'env', 'owner', 'costcenter']) AS tag, unnest([app, env, "owner", costcenter]) AS tag_value
    FROM ledger_lines
)
WHERE tag_value IS NULL
GROUP BY ALL
