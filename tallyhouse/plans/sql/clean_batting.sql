-- The least valid row of each player, season and stint. Nulls sort last.
SELECT *
FROM valid_batting
QUALIFY row_number() OVER (
    PARTITION BY playerid, yearid, stint
    ORDER BY teamid, lgid, games, ab, runs, h, h2b, h3b, hr, rbi, sb, cs, bb, so, ibb, hbp, sh, sf, gidp
) = 1
