SELECT teamid, yearid, total_payroll, ab, hr, ba, slg, hr_per_million FROM team_seasons ORDER BY yearid DESC, teamid
