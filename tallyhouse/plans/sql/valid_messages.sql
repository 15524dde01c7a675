-- Each valid feed message once.
SELECT DISTINCT * EXCLUDE (received_at) REPLACE (nullif(lgid, '') AS lgid)
FROM batting_feed
WHERE playerid <> '' AND teamid <> '' AND yearid BETWEEN 1800 AND 2100 AND ab >= 0 AND h >= 0 AND hr >= 0
