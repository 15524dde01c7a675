SELECT CASE WHEN yearid IS NOT NULL THEN 'season' WHEN teamid IS NOT NULL THEN 'team' ELSE 'all' END AS grain,
    yearid, teamid, count(*) AS team_seasons, sum(total_payroll)::BIGINT AS total_payroll,
    sum(ab)::BIGINT AS ab, sum(hr)::BIGINT AS hr, sum(h) / nullif(sum(ab), 0) AS ba,
    sum(bases) / nullif(sum(ab), 0) AS slg, 1e6 * sum(hr) / sum(total_payroll) AS hr_per_million
FROM team_seasons
WHERE total_payroll IS NOT NULL
GROUP BY GROUPING SETS ((yearid), (teamid), ())
HAVING count(*) > 0
