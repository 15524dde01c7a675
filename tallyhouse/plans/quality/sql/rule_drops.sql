WITH declared (dataset, required, ranged) AS (
    VALUES ('Batting', ['playerid', 'yearid', 'teamid'], ['yearid', 'ab', 'h', 'hr']),
        ('Salaries', ['playerid', 'yearid', 'teamid'], ['yearid', 'salary']),
        ('People', ['playerid'], []), ('Schools', ['schoolid'], []),
        ('CollegePlaying', ['playerid', 'schoolid', 'yearid'], ['yearid'])
),
rules AS (
    SELECT dataset, rule_no::INT AS rule_no, (required || ranged)[rule_no] AS column_name,
        CASE WHEN rule_no <= len(required) THEN 'not_null' WHEN column_name IS NULL THEN 'duplicate' ELSE 'range' END
            AS "rule"
    FROM (SELECT *, unnest(generate_series(1, len(required) + len(ranged) + 1)) AS rule_no FROM declared)
)
SELECT dataset, rule_no, "rule", column_name,
    CASE WHEN "rule" = 'duplicate'
        THEN count(row_key) FILTER (failed IS NULL) - count(DISTINCT row_key) FILTER (failed IS NULL)
        ELSE count(*) FILTER (failed = rule_no) END AS dropped
FROM rules LEFT JOIN judged_rows USING (dataset)
GROUP BY dataset, rule_no, "rule", column_name
