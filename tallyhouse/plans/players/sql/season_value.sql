SELECT playerid, yearid, total_payroll, ab, hr,
    round(1000 * h / nullif(ab, 0)) / 1000 AS ba,
    round(1000 * bases / nullif(ab, 0)) / 1000 AS slg,
    round(1e8 * hr / total_payroll) / 100 AS hr_per_million
FROM player_seasons
