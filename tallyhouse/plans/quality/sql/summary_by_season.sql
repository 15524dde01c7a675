SELECT dataset, yearid, total_rows, invalid_rows, total_rows - invalid_rows - clean_rows AS duplicate_rows, clean_rows,
    round(1000 * clean_rows / total_rows) / 10 AS pass_rate
FROM (
    SELECT dataset, yearid, count(*) AS total_rows, count(failed) AS invalid_rows,
        count(DISTINCT row_key) FILTER (failed IS NULL) AS clean_rows
    FROM judged_rows
    WHERE dataset IN ('Batting', 'Salaries', 'CollegePlaying')
    GROUP BY ALL
)
