WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY yearid ORDER BY hr_per_million DESC))::INT AS season_rank
    FROM team_seasons
    WHERE total_payroll IS NOT NULL
)
SELECT this.yearid, this.teamid, this.hr_per_million, this.season_rank,
    max(past.season_rank - this.season_rank) FILTER (past.yearid = this.yearid - 1) AS rank_gain,
    round(1e8 * sum(past.hr) / sum(past.total_payroll)) / 100 AS three_season_hr_per_million
FROM ranked AS this
JOIN ranked AS past ON past.teamid = this.teamid AND past.yearid BETWEEN this.yearid - 2 AND this.yearid
GROUP BY ALL
