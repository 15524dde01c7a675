SELECT lever, base, round(low, 2)::DECIMAL(28, 2) AS savings_low, round(high, 2)::DECIMAL(28, 2) AS savings_high,
    round(total - high, 2)::DECIMAL(28, 2) AS new_low, round(total - low, 2)::DECIMAL(28, 2) AS new_high,
    round((100000 * low)::HUGEINT / nullif(1000 * total, 0)::HUGEINT) AS pct_low,
    round((100000 * high)::HUGEINT / nullif(1000 * total, 0)::HUGEINT) AS pct_high
FROM lever_savings
