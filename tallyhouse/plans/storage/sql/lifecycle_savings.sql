WITH prices (name, price) AS (VALUES ('STANDARD', 1.00), ('STANDARD_IA', 0.55), ('DEEP_ARCHIVE', 0.05))
SELECT bucket_name, sum(bytes)::BIGINT AS total_bytes,
    sum(bytes * coalesce(present.price, 1))::DECIMAL(28, 2) AS present_cost,
    sum(bytes * coalesce(ruled.price, 0))::DECIMAL(28, 2) AS ruled_cost,
    round((1000 * (total_bytes - ruled_cost))::HUGEINT / nullif(total_bytes, 0)) / 10 AS saving_pct
FROM landing_objects
LEFT JOIN prices AS present ON present.name = storage_class
LEFT JOIN prices AS ruled ON ruled.name = tier
GROUP BY bucket_name
