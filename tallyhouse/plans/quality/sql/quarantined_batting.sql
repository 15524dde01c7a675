SELECT * EXCLUDE (reason), reason[1] AS "rule", reason[2] AS column_name
FROM (
    SELECT *,
        CASE WHEN playerid IS NULL THEN ['not_null', 'playerid'] WHEN yearid IS NULL THEN ['not_null', 'yearid']
            WHEN teamid IS NULL THEN ['not_null', 'teamid']
            WHEN yearid NOT BETWEEN 1800 AND 2100 THEN ['range', 'yearid']
            WHEN coalesce(ab, -1) < 0 THEN ['range', 'ab'] WHEN coalesce(h, -1) < 0 THEN ['range', 'h']
            WHEN coalesce(hr, -1) < 0 THEN ['range', 'hr'] ELSE ['duplicate'] END AS reason
    FROM (
        SELECT * REPLACE (nullif(playerid, '') AS playerid, nullif(teamid, '') AS teamid, nullif(lgid, '') AS lgid)
        FROM batting
        EXCEPT ALL
        SELECT * FROM clean_batting
    )
)
