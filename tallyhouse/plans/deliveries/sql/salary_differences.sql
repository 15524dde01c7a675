WITH delivered AS (
    SELECT playerid, yearid, teamid, salary AS delivered_salary, file_path
    FROM (
        SELECT file_path, delivered_at,
            fields[list_position("header", 'playerID')] AS playerid,
            try_cast(regexp_extract(fields[list_position("header", 'yearID')], '^[0-9]+$') AS INT) AS yearid,
            fields[list_position("header", 'teamID')] AS teamid,
            try_cast(regexp_extract(fields[list_position("header", 'salary')], '^[0-9]+$') AS BIGINT) AS salary
        FROM file_lines
        WHERE dataset = 'Salaries' AND line_no > 0
    )
    WHERE playerid IS NOT NULL AND teamid IS NOT NULL AND yearid BETWEEN 1800 AND 2100 AND salary >= 1
    QUALIFY row_number() OVER (
        PARTITION BY playerid, yearid, teamid ORDER BY delivered_at DESC, file_path DESC, salary
    ) = 1
),
curated AS (
    SELECT playerid, yearid, teamid, salary AS curated_salary
    FROM clean_salaries SEMI JOIN delivered USING (yearid, teamid)
)
SELECT playerid, yearid, teamid,
    CASE WHEN curated_salary IS NULL THEN 'only_delivered' WHEN delivered_salary IS NULL THEN 'only_curated'
        ELSE 'different' END AS status,
    delivered_salary, curated_salary, file_path
FROM delivered FULL JOIN curated USING (playerid, yearid, teamid)
WHERE delivered_salary IS DISTINCT FROM curated_salary
