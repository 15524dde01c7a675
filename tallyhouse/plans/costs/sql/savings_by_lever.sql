SELECT lever, base, round(low, 2)::DECIMAL(28, 2) AS savings_low, round(high, 2)::DECIMAL(28, 2) AS savings_high
FROM lever_savings
WHERE lever <> 'combined'
