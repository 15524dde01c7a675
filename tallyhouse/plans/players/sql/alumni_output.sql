SELECT schoolid, schoolname, count(*) AS alumni, count(known) AS known_alumni, count(hr) AS batters,
    coalesce(sum(hr), 0)::BIGINT AS hr, coalesce(sum(earnings), 0)::BIGINT AS earnings
FROM (SELECT DISTINCT playerid, schoolid FROM clean_college_playing)
LEFT JOIN clean_schools USING (schoolid)
LEFT JOIN (SELECT playerid, true AS known FROM clean_people) USING (playerid)
LEFT JOIN (SELECT playerid, sum(hr) AS hr FROM clean_batting GROUP BY ALL) USING (playerid)
LEFT JOIN (SELECT playerid, sum(salary) AS earnings FROM clean_salaries GROUP BY ALL) USING (playerid)
GROUP BY ALL
