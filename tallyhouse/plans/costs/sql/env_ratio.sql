SELECT round(10 * sum(cents) FILTER (tag_env = 'prod') / nullif(sum(cents) FILTER (tag_env = 'dev'), 0)) / 10 AS ratio
FROM ledger_lines
