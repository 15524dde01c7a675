SELECT *, row_number() OVER ranking AS place, (sum(savings_low) OVER ranking)::DECIMAL(28, 2) AS cumulative_low
FROM (
    SELECT app AS tag_app,
        coalesce(sum(dollars) FILTER (usage_type LIKE 'BoxUsage%'), 0)::DECIMAL(28, 2) AS on_demand,
        coalesce(sum(dollars) FILTER (service = 'AmazonS3'), 0)::DECIMAL(28, 2) AS s3,
        round(0.7 * on_demand + 0.4 * s3, 2)::DECIMAL(28, 2) AS savings_low,
        round(on_demand + 0.5 * s3, 2)::DECIMAL(28, 2) AS savings_high
    FROM ledger_lines
    GROUP BY app
)
WINDOW ranking AS (ORDER BY savings_low DESC, tag_app NULLS LAST)
