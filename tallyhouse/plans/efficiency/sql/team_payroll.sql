SELECT yearid, teamid, sum(salary)::BIGINT AS total_payroll FROM clean_salaries GROUP BY ALL
