WITH changes AS (
    SELECT *
    FROM valid_messages
    QUALIFY (teamid, lgid, games, ab, runs, h, h2b, h3b, hr, rbi, sb, cs, bb, so, ibb, hbp, sh, sf, gidp)
        IS DISTINCT FROM
        lag((teamid, lgid, games, ab, runs, h, h2b, h3b, hr, rbi, sb, cs, bb, so, ibb, hbp, sh, sf, gidp))
            OVER (PARTITION BY playerid, yearid, stint ORDER BY issued_at, feed_id)
)
SELECT * EXCLUDE (issued_at), (row_number() OVER line)::INT AS version_no, issued_at AS valid_from,
    lead(issued_at) OVER line AS valid_to
FROM changes
WINDOW line AS (PARTITION BY playerid, yearid, stint ORDER BY issued_at, feed_id)
