WITH variants AS (SELECT *, count(*) AS copies FROM valid_batting GROUP BY ALL),
conflicts AS (
    SELECT playerid, yearid, stint, sum(copies)::BIGINT AS copies, count(*) AS variants,
        count(DISTINCT [COLUMNS(* EXCLUDE (playerid, yearid, stint, copies))]) > 1
    FROM variants
    GROUP BY playerid, yearid, stint
    HAVING count(*) > 1
)
SELECT playerid, yearid, stint, copies, variants,
    array_to_string(list_where(
        string_split('teamid lgid games ab runs h h2b h3b hr rbi sb cs bb so ibb hbp sh sf gidp', ' '),
        [teamid, lgid, games, ab, runs, h, h2b, h3b, hr, rbi, sb, cs, bb, so, ibb, hbp, sh, sf, gidp]
    ), ',') AS differing_columns
FROM conflicts
