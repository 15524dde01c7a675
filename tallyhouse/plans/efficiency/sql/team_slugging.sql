SELECT yearid, teamid, ab, bases, slg FROM team_seasons
