-- The newest valid message of each batting line.
SELECT *
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint ORDER BY issued_at DESC, feed_id DESC) = 1
