-- What validation leaves of each dataset.
SELECT dataset, total_rows, invalid_rows, total_rows - invalid_rows - clean_rows AS duplicate_rows, clean_rows,
    coalesce(round(1000 * clean_rows / nullif(total_rows, 0)) / 10, 0) AS pass_rate
FROM (
    SELECT dataset, count(row_key) AS total_rows, count(failed) AS invalid_rows,
        count(DISTINCT row_key) FILTER (failed IS NULL) AS clean_rows
    FROM (VALUES ('Batting'), ('Salaries'), ('People'), ('Schools'), ('CollegePlaying')) AS datasets (dataset)
    LEFT JOIN judged_rows USING (dataset)
    GROUP BY dataset
)
