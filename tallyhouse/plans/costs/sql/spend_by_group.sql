SELECT service, CASE WHEN service = 'AmazonEC2' THEN usage_type END AS usage_type,
    sum(dollars)::DECIMAL(28, 2) AS amount,
    round(1000 * sum(cents) / nullif(sum(sum(cents)) OVER (), 0)) / 10 AS pct_of_total
FROM ledger_lines
WHERE service IS NOT NULL AND usage_type IS NOT NULL
GROUP BY 1, 2
ORDER BY 3 DESC
