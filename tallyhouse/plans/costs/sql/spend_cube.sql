SELECT grouping(usage_month, service, tag_env, tag_app)::INT AS rolled_up, usage_month, service, tag_env, tag_app,
    count(*) AS line_items, sum(dollars)::DECIMAL(28, 2) AS amount
FROM ledger_lines
GROUP BY CUBE (usage_month, service, tag_env, tag_app)
HAVING count(*) > 0
