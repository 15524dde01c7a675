SELECT bucket_name, regexp_replace(object_key, '[^/]*$', '') AS folder, count(*) AS small_files,
    sum(size_bytes)::BIGINT AS small_bytes, ((sum(size_bytes) + 134217727) // 134217728)::BIGINT AS files_after
FROM (
    SELECT *
    FROM storage_objects
    WHERE lake_zone = 'curated'
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY created_at DESC, version_id DESC) = 1
)
WHERE NOT is_delete_marker AND size_bytes BETWEEN 1 AND 33554431
GROUP BY ALL
HAVING count(*) > 1
