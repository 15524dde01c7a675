SELECT *, (rank() OVER (PARTITION BY yearid, metric ORDER BY score DESC))::INT AS place
FROM (
    SELECT yearid, 'hr' AS metric, playerid, hr::DOUBLE AS score FROM player_seasons WHERE hr > 0
    UNION ALL SELECT yearid, 'ba', playerid, h / ab FROM player_seasons WHERE ab >= 300
    UNION ALL SELECT yearid, 'slg', playerid, bases / ab FROM player_seasons WHERE ab >= 300 AND bases IS NOT NULL
)
QUALIFY place <= 10
