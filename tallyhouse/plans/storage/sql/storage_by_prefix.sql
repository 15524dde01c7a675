SELECT bucket_name, left(object_key, cut) AS prefix, (cut - length(replace(prefix, '/', '')))::INT AS slashes,
    count(*) AS versions, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 1048576) AS small_files, max(created_at)::DATE AS newest_date
FROM (SELECT *, unnest(generate_series(0, length(object_key))) AS cut FROM storage_objects WHERE NOT is_delete_marker)
WHERE cut = 0 OR object_key[cut] = '/'
GROUP BY bucket_name, prefix, cut
