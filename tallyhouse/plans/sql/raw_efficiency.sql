-- The efficiency report over unvalidated rows, for team-seasons with a payroll.
SELECT teamid, yearid, total_payroll, ab, hr,
    round(1000 * h / nullif(ab, 0)) / 1000 AS ba,
    round(1000 * bases / nullif(ab, 0)) / 1000 AS slg,
    round(1e8 * hr / nullif(total_payroll, 0)) / 100 AS hr_per_million
FROM (
    SELECT yearid, teamid, sum(ab)::BIGINT AS ab, sum(h) AS h, sum(hr)::BIGINT AS hr,
        sum(h::BIGINT + h2b + 2 * h3b::BIGINT + 3 * hr::BIGINT) AS bases
    FROM batting
    GROUP BY ALL
)
JOIN (SELECT yearid, teamid, sum(salary)::BIGINT AS total_payroll FROM salaries GROUP BY ALL) USING (yearid, teamid)
WHERE teamid <> '' AND total_payroll IS NOT NULL
