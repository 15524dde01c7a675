-- Every raw row of the five datasets with its key and the number of the first rule it fails, if any.
SELECT 'Batting' AS dataset, yearid, [playerid, yearid::VARCHAR, stint::VARCHAR] AS row_key,
    CASE WHEN coalesce(playerid, '') = '' THEN 1 WHEN yearid IS NULL THEN 2 WHEN coalesce(teamid, '') = '' THEN 3
        WHEN yearid NOT BETWEEN 1800 AND 2100 THEN 4 WHEN coalesce(ab, -1) < 0 THEN 5
        WHEN coalesce(h, -1) < 0 THEN 6 WHEN coalesce(hr, -1) < 0 THEN 7 END AS failed
FROM batting
UNION ALL
SELECT 'Salaries', yearid, [playerid, yearid::VARCHAR, teamid],
    CASE WHEN coalesce(playerid, '') = '' THEN 1 WHEN yearid IS NULL THEN 2 WHEN coalesce(teamid, '') = '' THEN 3
        WHEN yearid NOT BETWEEN 1800 AND 2100 THEN 4 WHEN coalesce(salary, 0) < 1 THEN 5 END
FROM salaries
UNION ALL
SELECT 'People', NULL, [playerid], CASE WHEN coalesce(playerid, '') = '' THEN 1 END FROM people
UNION ALL
SELECT 'Schools', NULL, [schoolid], CASE WHEN coalesce(schoolid, '') = '' THEN 1 END FROM schools
UNION ALL
SELECT 'CollegePlaying', yearid, [playerid, schoolid, yearid::VARCHAR],
    CASE WHEN coalesce(playerid, '') = '' THEN 1 WHEN coalesce(schoolid, '') = '' THEN 2 WHEN yearid IS NULL THEN 3
        WHEN yearid NOT BETWEEN 1800 AND 2100 THEN 4 END
FROM college_playing
