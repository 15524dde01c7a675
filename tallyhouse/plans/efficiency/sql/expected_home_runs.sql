SELECT yearid, teamid, ab, hr, total_payroll,
    ab * CASE WHEN min(pay) OVER season = max(pay) OVER season THEN avg(hr / ab) OVER season
        ELSE regr_intercept(hr / ab, pay) OVER season + pay * regr_slope(hr / ab, pay) OVER season END AS expected_hr
FROM (SELECT *, total_payroll / ab AS pay FROM team_seasons WHERE ab > 0 AND total_payroll IS NOT NULL)
WINDOW season AS (PARTITION BY yearid)
