SELECT yearid, teamid, count(hr) AS batters, count(salary) AS paid_players,
    count(*) FILTER (salary IS NULL) AS unpaid_batters,
    coalesce(sum(hr) FILTER (salary IS NULL), 0)::BIGINT AS unpaid_hr,
    count(*) FILTER (hr IS NULL) AS non_batting_paid,
    coalesce(sum(salary) FILTER (hr IS NULL), 0)::BIGINT AS non_batting_payroll
FROM (SELECT playerid, yearid, teamid, sum(hr) AS hr FROM clean_batting GROUP BY ALL)
FULL JOIN clean_salaries USING (playerid, yearid, teamid)
GROUP BY ALL
