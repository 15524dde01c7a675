-- Each valid attendance once.
SELECT DISTINCT playerid, schoolid, yearid
FROM college_playing
WHERE playerid <> '' AND schoolid <> '' AND yearid BETWEEN 1800 AND 2100
