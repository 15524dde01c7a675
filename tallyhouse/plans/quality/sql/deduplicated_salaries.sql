SELECT *
FROM (
    SELECT nullif(playerid, '') AS playerid, yearid, nullif(teamid, '') AS teamid, nullif(lgid, '') AS lgid, salary
    FROM salaries
)
QUALIFY row_number() OVER (PARTITION BY playerid, yearid, teamid ORDER BY lgid, salary) = 1
