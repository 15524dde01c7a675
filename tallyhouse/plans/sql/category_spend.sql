-- The spend of each category, beside the total that shares refer to.
UNPIVOT (
    SELECT
        coalesce(sum(dollars) FILTER (service IS NOT NULL AND usage_type IS NOT NULL), 0) AS total,
        coalesce(sum(dollars) FILTER (usage_type LIKE 'BoxUsage%'), 0) AS on_demand,
        coalesce(sum(dollars) FILTER (usage_type LIKE 'SpotUsage%'), 0) AS spot,
        coalesce(sum(dollars) FILTER (service = 'EC2-Other'), 0) AS ebs,
        coalesce(sum(dollars) FILTER (service = 'AmazonS3'), 0) AS s3,
        on_demand + ebs AS compute,
        coalesce(sum(dollars) FILTER (usage_type ILIKE '%storage%'), 0) AS "storage",
        coalesce(sum(dollars) FILTER (service = 'AmazonS3' AND usage_type ILIKE '%requests%'), 0) AS requests,
        coalesce(sum(dollars) FILTER ("owner" IS NULL OR costcenter IS NULL), 0) AS unattributable
    FROM ledger_lines
)
ON COLUMNS(* EXCLUDE (total)) INTO NAME category VALUE amount
