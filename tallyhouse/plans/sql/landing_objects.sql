-- The stored objects of the landing zone with their age and due tier on the inventory's date.
SELECT *, coalesce(size_bytes, 0) AS bytes, DATE '2025-07-01' - created_at::DATE AS age,
    CASE WHEN age < 7 THEN 'STANDARD' WHEN age < 30 THEN 'STANDARD_IA' WHEN age < 90 THEN 'DEEP_ARCHIVE'
        ELSE 'EXPIRED' END AS tier
FROM storage_objects
WHERE lake_zone = 'landing' AND NOT is_delete_marker
