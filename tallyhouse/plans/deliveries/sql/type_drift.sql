WITH cells AS (
    SELECT file_path, dataset, line_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM file_lines
),
inferred AS (
    SELECT file_path, column_no,
        CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type
    FROM cells
    WHERE line_no > 0 AND cell IS NOT NULL
    GROUP BY ALL
),
headed AS (
    SELECT file_path, dataset, column_no, cell AS column_name, inferred_type
    FROM cells LEFT JOIN inferred USING (file_path, column_no)
    WHERE line_no = 0
),
usual AS (
    SELECT dataset, column_name, inferred_type AS usual_type
    FROM headed
    WHERE inferred_type IS NOT NULL
    GROUP BY dataset, column_name, inferred_type
    QUALIFY row_number() OVER (
        PARTITION BY dataset, column_name
        ORDER BY count(*) DESC, list_position(['int', 'bigint', 'double', 'date', 'string'], inferred_type)
    ) = 1
)
SELECT file_path, column_no, headed.column_name, inferred_type, usual_type,
    coalesce(inferred_type <> usual_type, false) AS drifted
FROM headed
LEFT JOIN usual ON usual.dataset = headed.dataset AND usual.column_name IS NOT DISTINCT FROM headed.column_name
