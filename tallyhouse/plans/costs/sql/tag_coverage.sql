SELECT tag, covered, total_rows, round(1000 * covered / nullif(total_rows, 0)) / 10 AS pct,
    CASE WHEN covered = total_rows THEN 'OK' ELSE '!!' END AS status
FROM (
    SELECT unnest(['app', 'env', 'owner', 'costcenter']) AS tag,
        unnest([count(app), count(env), count("owner"), count(costcenter)]) AS covered, count(*) AS total_rows
    FROM ledger_lines
)
