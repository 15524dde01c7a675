-- The unrounded savings of each lever and of all combined.
SELECT coalesce(lever, 'combined') AS lever, max(total)::DECIMAL(28, 2) AS total,
    (CASE WHEN lever IS NULL THEN max(total) ELSE max(amount) END)::DECIMAL(28, 2) AS base,
    sum(amount * low_rate) AS low, sum(amount * high_rate) AS high
FROM (VALUES ('spot', 'on_demand', 0.6, 0.8), ('idle', 'on_demand', 0.1, 0.2), ('lifecycle', 's3', 0.4, 0.5))
    AS levers (lever, category, low_rate, high_rate)
JOIN category_spend USING (category)
GROUP BY ROLLUP (lever)
