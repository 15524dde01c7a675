WITH pairs AS (
    SELECT usage_month, coalesce(app, '') AS app, coalesce(service, '') AS service, sum(dollars) AS spent
    FROM ledger_lines
    WHERE usage_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT usage_month, nullif(app, '') AS tag_app, nullif(service, '') AS service,
        coalesce(earlier, 0)::DECIMAL(28, 2) AS previous_amount, coalesce(spent, 0)::DECIMAL(28, 2) AS amount,
        (amount - previous_amount)::DECIMAL(28, 2) AS delta
    FROM pairs
    FULL JOIN (SELECT (usage_month + INTERVAL 1 MONTH)::DATE AS usage_month, app, service, spent AS earlier FROM pairs)
        USING (usage_month, app, service)
)
SELECT usage_month,
    (row_number() OVER (PARTITION BY usage_month ORDER BY abs(delta) DESC, tag_app, service))::INT AS place,
    tag_app, service, previous_amount, amount, delta
FROM compared
WHERE delta <> 0
    AND usage_month > (SELECT min(usage_month) FROM pairs) AND usage_month <= (SELECT max(usage_month) FROM pairs)
QUALIFY place <= 10
