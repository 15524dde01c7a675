SELECT category, amount::DECIMAL(28, 2) AS amount,
    round((100000 * amount)::HUGEINT / nullif(100 * total, 0)::HUGEINT) / 10 AS pct
FROM category_spend
WHERE category <> 'unattributable'
