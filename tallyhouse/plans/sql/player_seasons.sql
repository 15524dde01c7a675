-- Totals of each player-season in clean batting.
SELECT *
FROM (
    SELECT playerid, yearid, sum(ab)::BIGINT AS ab, sum(h)::BIGINT AS h, sum(hr)::BIGINT AS hr,
        sum(h::BIGINT + h2b + 2 * h3b::BIGINT + 3 * hr::BIGINT)::BIGINT AS bases
    FROM clean_batting
    GROUP BY ALL
)
LEFT JOIN (SELECT playerid, yearid, sum(salary)::BIGINT AS total_payroll FROM clean_salaries GROUP BY ALL)
    USING (playerid, yearid)
