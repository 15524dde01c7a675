WITH both_versions AS (
    SELECT *, NULL::BIGINT AS feed_id FROM clean_batting
    UNION ALL BY NAME
    SELECT * EXCLUDE (issued_at) FROM latest_messages
),
variants AS (SELECT * EXCLUDE (feed_id), max(feed_id) AS feed_id, count(*) AS copies FROM both_versions GROUP BY ALL)
SELECT * EXCLUDE (copies),
    CASE WHEN feed_id IS NULL THEN 'kept' WHEN copies = 2 THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY playerid, yearid, stint) = 2 THEN 'updated' ELSE 'inserted' END AS outcome
FROM variants
QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint ORDER BY feed_id NULLS LAST) = 1
