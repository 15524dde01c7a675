SELECT file_path, dataset, delivered_at, (len(lines) - 1)::INT AS records,
    first(file_path) OVER (PARTITION BY dataset, lines ORDER BY delivered_at, file_path) AS original_path
FROM file_texts
WHERE len(lines) > 1
QUALIFY file_path <> original_path
