SELECT count(*) AS records, min(usage_date) AS first_date, max(usage_date) AS last_date,
    coalesce(sum(dollars) FILTER (service IS NOT NULL AND usage_type IS NOT NULL), 0)::DECIMAL(28, 2) AS total,
    coalesce(sum(dollars) FILTER (service IS NULL OR usage_type IS NULL), 0)::DECIMAL(28, 2) AS unclassified
FROM ledger_lines
