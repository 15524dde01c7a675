SELECT app AS tag_app, sum(dollars)::DECIMAL(28, 2) AS on_demand,
    coalesce(sum(dollars) FILTER (idle), 0)::DECIMAL(28, 2) AS idle,
    round(1000 * coalesce(sum(cents) FILTER (idle), 0) / nullif(sum(cents), 0)) / 10 AS idle_pct
FROM (SELECT *, isodow(usage_date) >= 6 AND lower(trim(env, ' ')) <> 'prod' AS idle FROM ledger_lines)
WHERE usage_type LIKE 'BoxUsage%'
GROUP BY app
