WITH days AS (
    SELECT tag_app, service, usage_date, sum(dollars)::DECIMAL(28, 2) AS amount, sum(cents)::DOUBLE AS cents
    FROM ledger_lines
    WHERE app IS NOT NULL AND service IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY ALL
)
SELECT tag_app, service, usage_date, amount, median(cents) OVER recent / 100 AS baseline,
    (count(*) OVER recent)::INT AS history_days
FROM days
WINDOW recent AS (
    PARTITION BY tag_app, service ORDER BY usage_date
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_days >= 14 AND cents > 3 * median(cents) OVER recent AND cents >= 1000 + median(cents) OVER recent
