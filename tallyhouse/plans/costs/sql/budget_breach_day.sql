SELECT tag_app, usage_month, min(usage_date) FILTER (to_date > 80) AS alert_date,
    (arg_min(to_date, usage_date) FILTER (to_date > 80))::DECIMAL(28, 2) AS spend_at_alert,
    min(usage_date) FILTER (to_date > 100) AS overrun_date, sum(dollars)::DECIMAL(28, 2) AS actual
FROM (
    SELECT *, sum(dollars) OVER (PARTITION BY app, usage_month ORDER BY usage_date) AS to_date
    FROM ledger_lines
    WHERE app IS NOT NULL AND usage_date IS NOT NULL
)
GROUP BY ALL
HAVING max(to_date) > 80
