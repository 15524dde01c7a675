SELECT playerid, namefirst, namelast, min(yearid) AS first_season, max(yearid) AS last_season,
    count(DISTINCT yearid) AS seasons, count(DISTINCT teamid) AS teams,
    sum(ab)::BIGINT AS ab, sum(h)::BIGINT AS h, sum(hr)::BIGINT AS hr, sum(h) / nullif(sum(ab), 0) AS ba, earnings
FROM clean_batting
LEFT JOIN clean_people USING (playerid)
LEFT JOIN (SELECT playerid, sum(salary)::BIGINT AS earnings FROM clean_salaries GROUP BY ALL) USING (playerid)
GROUP BY ALL
