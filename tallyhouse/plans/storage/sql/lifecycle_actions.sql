SELECT version_id, bucket_name, object_key, storage_class, size_bytes, tier AS due_tier,
    (age - CASE tier WHEN 'STANDARD_IA' THEN 7 WHEN 'DEEP_ARCHIVE' THEN 30 ELSE 90 END)::INT AS days_overdue
FROM landing_objects
WHERE age >= 90 OR (storage_class = 'STANDARD' AND age >= 7) OR (storage_class = 'STANDARD_IA' AND age >= 30)
