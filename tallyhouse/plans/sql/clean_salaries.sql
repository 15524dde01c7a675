-- The least valid row of each player, season and team.
SELECT playerid, yearid, teamid, nullif(lgid, '') AS lgid, salary
FROM salaries
WHERE playerid <> '' AND teamid <> '' AND yearid BETWEEN 1800 AND 2100 AND salary >= 1
QUALIFY row_number() OVER (PARTITION BY playerid, yearid, teamid ORDER BY nullif(lgid, ''), salary) = 1
