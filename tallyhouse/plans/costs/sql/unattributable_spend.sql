SELECT usage_month, count(*) FILTER (orphaned) AS line_items,
    coalesce(sum(dollars) FILTER (orphaned), 0)::DECIMAL(28, 2) AS amount, sum(dollars)::DECIMAL(28, 2) AS total,
    round(1000 * coalesce(sum(cents) FILTER (orphaned), 0) / nullif(sum(cents), 0)) / 10 AS pct
FROM (SELECT *, "owner" IS NULL OR costcenter IS NULL AS orphaned FROM ledger_lines)
GROUP BY usage_month
