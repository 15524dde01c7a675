-- The fields of each non-empty line of each delivered file, with the file's header. The header is line 0.
SELECT *, first(fields) OVER (PARTITION BY file_path ORDER BY line_no) AS "header"
FROM (
    SELECT file_path, dataset, delivered_at, line_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no
        FROM file_texts
    )
)
