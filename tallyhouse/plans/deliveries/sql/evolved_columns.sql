WITH cells AS (
    SELECT dataset, names[place] AS column_name, if(line_no > 0, fields[place], NULL) AS cell
    FROM (
        SELECT dataset, line_no, fields, generate_subscripts("header", 1) AS place,
            list_transform(
                "header", lambda heading: translate(heading, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            ) AS names
        FROM file_lines
    )
    WHERE column_name IS NOT NULL AND list_position(names, column_name) = place
),
counted AS (
    SELECT dataset, column_name, count(cell) AS filled,
        count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) AS numbers,
        count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '-?[0-9]+')) AS whole_numbers,
        count(try_cast(cell AS DATE)) FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\d')) AS dates,
        sum(try_cast(cell AS DOUBLE)) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) AS summed
    FROM cells
    GROUP BY ALL
)
SELECT dataset, column_name,
    CASE WHEN 2 * numbers > filled THEN if(whole_numbers = numbers, 'bigint', 'double')
        WHEN 2 * dates > filled THEN 'date' ELSE 'string' END AS column_type,
    CASE column_type WHEN 'string' THEN filled WHEN 'date' THEN dates ELSE numbers END AS loaded,
    filled - loaded AS rescued,
    if(2 * numbers > filled, summed, NULL) AS total
FROM counted
