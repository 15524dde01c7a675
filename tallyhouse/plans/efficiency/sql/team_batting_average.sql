SELECT yearid, teamid, ab, h, ba FROM team_seasons
