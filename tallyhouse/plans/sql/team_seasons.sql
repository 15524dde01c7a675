-- Totals and rounded rates of each team-season in clean batting. Ratios are scaled before rounding to keep ties exact.
SELECT *,
    round(1000 * h / nullif(ab, 0)) / 1000 AS ba,
    round(1000 * bases / nullif(ab, 0)) / 1000 AS slg,
    round(1e8 * hr / total_payroll) / 100 AS hr_per_million
FROM (
    SELECT yearid, teamid, sum(ab)::BIGINT AS ab, sum(h)::BIGINT AS h, sum(hr)::BIGINT AS hr,
        sum(h::BIGINT + h2b + 2 * h3b::BIGINT + 3 * hr::BIGINT)::BIGINT AS bases
    FROM clean_batting
    GROUP BY ALL
)
LEFT JOIN (SELECT yearid, teamid, sum(salary)::BIGINT AS total_payroll FROM clean_salaries GROUP BY ALL)
    USING (yearid, teamid)
