SELECT CASE WHEN birthyear BETWEEN yearid - 60 AND yearid - 15 THEN yearid - birthyear END AS age,
    count(*) AS player_seasons, sum(h) / nullif(sum(ab), 0) AS ba, count(total_payroll) AS paid_seasons,
    avg(total_payroll) AS mean_salary,
    1e6 * sum(hr) FILTER (total_payroll IS NOT NULL) / sum(total_payroll) AS hr_per_million
FROM player_seasons LEFT JOIN clean_people USING (playerid)
GROUP BY ALL
