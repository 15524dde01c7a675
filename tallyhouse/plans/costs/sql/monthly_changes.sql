SELECT usage_month, (sum(dollars) - lag(sum(dollars)) OVER months)::DECIMAL(28, 2) AS delta,
    round(1000 * (sum(cents) - lag(sum(cents)) OVER months) / nullif(lag(sum(cents)) OVER months, 0)) / 10 AS pct,
    CASE WHEN delta > 0 THEN 'UP' ELSE 'DOWN' END AS direction
FROM ledger_lines
WHERE usage_date IS NOT NULL
GROUP BY usage_month
WINDOW months AS (ORDER BY usage_month)
QUALIFY delta IS NOT NULL
