SELECT bucket_name,
    count(*) FILTER (replaced_at IS NULL AND NOT is_delete_marker) AS live_keys,
    count(*) FILTER (replaced_at IS NULL AND is_delete_marker) AS deleted_keys,
    coalesce(sum(size_bytes) FILTER (replaced_at IS NULL AND NOT is_delete_marker), 0)::BIGINT AS live_bytes,
    count(*) FILTER (replaced_at IS NOT NULL AND NOT is_delete_marker) AS old_versions,
    coalesce(sum(size_bytes) FILTER (replaced_at IS NOT NULL AND NOT is_delete_marker), 0)::BIGINT AS old_bytes,
    coalesce(sum(size_bytes) FILTER (replaced_at < '2025-06-02' AND NOT is_delete_marker), 0)::BIGINT AS stale_bytes
FROM (
    SELECT *,
        lead(created_at) OVER (PARTITION BY bucket_name, object_key ORDER BY created_at, version_id) AS replaced_at
    FROM storage_objects
    WHERE lake_zone = 'curated'
)
GROUP BY bucket_name
