SELECT yearid, teamid, count(*) AS players, sum(salary)::BIGINT AS total_payroll, median(salary) AS median_salary,
    list_sum(max(salary, 5)) / sum(salary) AS top_five_share,
    sum(ahead_by) / (count(*) * sum(salary)) AS gini
FROM (
    SELECT *, salary::HUGEINT * count(*) OVER paid_no_more - sum(salary) OVER paid_no_more AS ahead_by
    FROM clean_salaries
    WINDOW paid_no_more AS (PARTITION BY yearid, teamid ORDER BY salary)
)
GROUP BY yearid, teamid
