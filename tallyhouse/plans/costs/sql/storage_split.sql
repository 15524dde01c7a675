SELECT (max(amount) FILTER (category = 'storage'))::DECIMAL(28, 2) AS "storage",
    (max(amount) FILTER (category = 'requests'))::DECIMAL(28, 2) AS requests,
    (max(amount) FILTER (category = 's3'))::DECIMAL(28, 2) AS s3_total
FROM category_spend
