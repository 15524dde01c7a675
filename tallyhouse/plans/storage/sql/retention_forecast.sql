WITH grid AS (
    SELECT *, unnest(generate_series(0, 90))::INT AS ahead
    FROM (VALUES ('STANDARD', -9999999, 6), ('STANDARD_IA', 7, 29), ('DEEP_ARCHIVE', 30, 89), ('EXPIRED', 90, 9999999))
        AS tiers (tier, youngest, oldest)
)
SELECT DATE '2025-07-01' + ahead AS as_of_date, grid.tier, count(age) AS objects,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM grid LEFT JOIN landing_objects ON age BETWEEN youngest - ahead AND oldest - ahead
GROUP BY ALL
