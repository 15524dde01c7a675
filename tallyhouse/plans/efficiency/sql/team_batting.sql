SELECT yearid, teamid, ab, h, hr, bases FROM team_seasons
