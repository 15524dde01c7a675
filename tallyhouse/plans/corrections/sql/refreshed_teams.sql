WITH corrected AS (
    SELECT *
    FROM (FROM clean_batting UNION ALL BY NAME FROM latest_messages)
    QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint ORDER BY feed_id NULLS LAST) = 1
),
rebuilt AS (
    SELECT yearid, teamid, sum(ab)::BIGINT AS ab, sum(h)::BIGINT AS h, sum(hr)::BIGINT AS hr FROM corrected GROUP BY ALL
),
payroll AS (SELECT yearid, teamid, sum(salary)::BIGINT AS paid FROM clean_salaries GROUP BY ALL)
SELECT yearid, teamid, paid AS total_payroll, rebuilt.ab, rebuilt.h, rebuilt.hr,
    round(1e8 * rebuilt.hr / paid) / 100 AS hr_per_million,
    coalesce(rebuilt.ab <> earlier.ab OR rebuilt.h <> earlier.h OR rebuilt.hr <> earlier.hr, true) AS changed
FROM rebuilt
LEFT JOIN payroll USING (yearid, teamid)
LEFT JOIN team_seasons AS earlier USING (yearid, teamid)
