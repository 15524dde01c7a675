WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS start, words
    FROM texts
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda start: {'start': start, 'passage': array_to_string(words[start : start + width - 1], ' ')}
    ), recursive := true)
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
),
hit_words AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS position
    FROM document_windows
    JOIN (SELECT item_id, array_to_string(words[start : start + width - 1], ' ') AS passage FROM item_windows)
        USING (passage)
)
SELECT id AS doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hit_words USING (id)
GROUP BY id, n_words
