WITH versions AS (SELECT * FROM storage_objects WHERE lake_zone = 'curated'),
latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY created_at DESC, version_id DESC) = 1
),
live_then AS (
    SELECT * FROM versions
    WHERE created_at <= '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY created_at DESC, version_id DESC) = 1
        AND NOT is_delete_marker
)
SELECT bucket_name, object_key,
    CASE WHEN live_then.version_id IS NULL THEN 'delete' WHEN latest.is_delete_marker THEN 'undelete'
        ELSE 'revert' END AS "action",
    latest.version_id AS current_version_id, live_then.version_id AS restore_version_id,
    live_then.size_bytes AS restore_bytes
FROM latest LEFT JOIN live_then USING (bucket_name, object_key)
WHERE coalesce(live_then.version_id <> latest.version_id, NOT latest.is_delete_marker)
