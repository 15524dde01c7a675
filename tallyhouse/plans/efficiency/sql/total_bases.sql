SELECT playerid, yearid, stint, teamid, h::BIGINT + h2b + 2 * h3b::BIGINT + 3 * hr::BIGINT AS bases FROM clean_batting
