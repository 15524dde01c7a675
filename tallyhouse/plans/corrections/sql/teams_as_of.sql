SELECT yearid, teamid, sum(ab)::BIGINT AS ab, sum(h)::BIGINT AS h, sum(hr)::BIGINT AS hr, total_payroll,
    round(1e8 * sum(hr) / total_payroll) / 100 AS hr_per_million
FROM (
    SELECT *
    FROM valid_messages
    WHERE issued_at <= '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint ORDER BY issued_at DESC, feed_id DESC) = 1
)
LEFT JOIN (SELECT yearid, teamid, sum(salary)::BIGINT AS total_payroll FROM clean_salaries GROUP BY ALL)
    USING (yearid, teamid)
GROUP BY yearid, teamid, total_payroll
