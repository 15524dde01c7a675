SELECT file_path, min_columns, coalesce(len("header"), 0)::INT AS actual_columns,
    actual_columns >= coalesce(min_columns, 0) AS passed,
    coalesce(array_to_string(list_filter(required, lambda name: list_position("header", name) IS NULL), ','), '')
        AS missing_required
FROM landing_files
LEFT JOIN (SELECT file_path, "header" FROM file_lines WHERE line_no = 0) USING (file_path)
LEFT JOIN (
    VALUES ('Batting', 22, ['playerID', 'yearID', 'teamID']), ('Salaries', 5, ['playerID', 'yearID', 'teamID']),
        ('People', 24, ['playerID']), ('Schools', 5, ['schoolID']),
        ('CollegePlaying', 3, ['playerID', 'schoolID', 'yearID'])
) AS rules (dataset, min_columns, required) USING (dataset)
