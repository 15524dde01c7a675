SELECT tag_app, usage_month, sum(dollars)::DECIMAL(28, 2) AS actual, round(sum(cents) / 10) / 10 AS pct_of_limit,
    sum(dollars) > 80 AS alert
FROM ledger_lines
WHERE app IS NOT NULL AND usage_date IS NOT NULL
GROUP BY ALL
