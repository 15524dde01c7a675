WITH layouts AS (
    SELECT dataset, list_transform("header", lambda name: coalesce(name, '')) AS headings, count(*) AS files,
        min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
    FROM file_lines
    WHERE line_no = 0
    GROUP BY ALL
),
compared AS (
    SELECT *, row_number() OVER habit = 1 AS is_usual, first(own) OVER habit AS usual
    FROM (SELECT *, list_filter(headings, lambda name, i: list_position(headings, name) = i) AS own FROM layouts)
    WINDOW habit AS (PARTITION BY dataset ORDER BY files DESC, headings)
)
SELECT dataset, array_to_string(headings, ',') AS layout, files, first_seen, last_seen, is_usual,
    coalesce(array_to_string(list_filter(own, lambda name: name NOT IN usual), ','), '') AS added,
    coalesce(array_to_string(list_filter(usual, lambda name: name NOT IN own), ','), '') AS dropped,
    list_filter(own, lambda name: name IN usual) <> list_filter(usual, lambda name: name IN own) AS reordered
FROM compared
