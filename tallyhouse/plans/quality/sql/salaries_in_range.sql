SELECT nullif(playerid, '') AS playerid, yearid, nullif(teamid, '') AS teamid, nullif(lgid, '') AS lgid, salary
FROM salaries
WHERE yearid BETWEEN 1800 AND 2100 AND salary >= 1
