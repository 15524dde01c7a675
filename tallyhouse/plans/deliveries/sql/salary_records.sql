SELECT file_path, line_no AS record_no,
    fields[list_position("header", 'playerID')] AS playerid,
    CASE WHEN regexp_full_match(year_text, '-?[0-9]+') THEN try_cast(year_text AS INT) END AS yearid,
    fields[list_position("header", 'teamID')] AS teamid,
    fields[list_position("header", 'lgID')] AS lgid,
    CASE WHEN regexp_full_match(salary_text, '-?[0-9]+') THEN try_cast(salary_text AS BIGINT) END AS salary,
    len(fields) <> len("header") OR (year_text IS NOT NULL AND yearid IS NULL)
        OR (salary_text IS NOT NULL AND salary IS NULL) AS malformed
FROM (
    SELECT *, fields[list_position("header", 'yearID')] AS year_text,
        fields[list_position("header", 'salary')] AS salary_text
    FROM file_lines
    WHERE dataset = 'Salaries' AND line_no > 0
)
