WITH rules (dataset, required, key_names) AS (
    VALUES ('Batting', ['playerID', 'yearID', 'teamID'], ['playerID', 'yearID', 'stint']),
        ('Salaries', ['playerID', 'yearID', 'teamID'], ['playerID', 'yearID', 'teamID']),
        ('People', ['playerID'], ['playerID']), ('Schools', ['schoolID'], ['schoolID']),
        ('CollegePlaying', ['playerID', 'schoolID', 'yearID'], ['playerID', 'schoolID', 'yearID'])
),
cells AS (
    SELECT file_path, line_no, required, key_names, name, fields[list_position("header", name)] AS cell,
        CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN
            coalesce(try_cast(cell AS DECIMAL(38, 30)), CASE WHEN cell LIKE '-%' THEN -9999 ELSE 9999 END)
        END AS number
    FROM (SELECT *, unnest("header") AS name FROM file_lines WHERE line_no > 0)
    LEFT JOIN rules USING (dataset)
),
judged AS (
    SELECT file_path, line_no,
        bool_and(coalesce(CASE
            WHEN name = 'yearID' THEN number BETWEEN 1800 AND 2100
            WHEN name = 'salary' THEN number >= 1
            WHEN name IN ('AB', 'H', 'HR') THEN number >= 0
            WHEN list_contains(required, name) THEN cell IS NOT NULL
            ELSE true END, false)) AS passes,
        list(cell ORDER BY name) FILTER (list_contains(key_names, name)) AS line_key
    FROM cells
    GROUP BY ALL
)
SELECT file_path, count(line_no) AS total_rows, count(*) FILTER (passes) AS valid_rows,
    count(DISTINCT coalesce(line_key, [line_no::VARCHAR])) FILTER (passes) AS clean_rows
FROM landing_files LEFT JOIN judged USING (file_path)
GROUP BY file_path
