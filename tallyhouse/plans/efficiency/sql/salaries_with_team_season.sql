SELECT nullif(playerid, '') AS playerid, yearid, teamid, nullif(lgid, '') AS lgid, salary
FROM salaries
WHERE yearid IS NOT NULL AND teamid <> ''
