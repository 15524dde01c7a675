-- Batting rows that pass the not-null and range rules, before deduplication.
SELECT * REPLACE (nullif(lgid, '') AS lgid)
FROM batting
WHERE playerid <> '' AND teamid <> '' AND yearid BETWEEN 1800 AND 2100 AND ab >= 0 AND h >= 0 AND hr >= 0
