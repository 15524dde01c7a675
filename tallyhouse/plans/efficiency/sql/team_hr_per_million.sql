SELECT yearid, teamid, hr, total_payroll, hr_per_million FROM team_seasons
