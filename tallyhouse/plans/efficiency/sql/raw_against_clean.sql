SELECT yearid, teamid, raw_ab, clean_ab, raw_hr, clean_hr, raw_payroll, clean_payroll
FROM (SELECT yearid, teamid, sum(ab)::BIGINT AS raw_ab, sum(hr)::BIGINT AS raw_hr FROM batting GROUP BY ALL)
LEFT JOIN (SELECT yearid, teamid, ab AS clean_ab, hr AS clean_hr FROM team_seasons) USING (yearid, teamid)
LEFT JOIN (SELECT yearid, teamid, sum(salary)::BIGINT AS raw_payroll FROM salaries GROUP BY ALL) USING (yearid, teamid)
LEFT JOIN (SELECT yearid, teamid, sum(salary)::BIGINT AS clean_payroll FROM clean_salaries GROUP BY ALL)
    USING (yearid, teamid)
WHERE yearid IS NOT NULL AND teamid <> ''
    AND (raw_ab IS DISTINCT FROM clean_ab OR raw_hr IS DISTINCT FROM clean_hr
        OR raw_payroll IS DISTINCT FROM clean_payroll)
