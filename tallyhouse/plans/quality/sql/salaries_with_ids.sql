SELECT playerid, yearid, teamid, nullif(lgid, '') AS lgid, salary
FROM salaries
WHERE playerid <> '' AND yearid IS NOT NULL AND teamid <> ''
