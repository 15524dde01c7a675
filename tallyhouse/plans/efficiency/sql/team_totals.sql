SELECT yearid, teamid, ab, h, hr, bases, total_payroll FROM team_seasons
