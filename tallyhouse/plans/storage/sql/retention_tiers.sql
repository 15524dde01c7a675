SELECT bucket_name, tier, count(*) AS objects, sum(bytes)::BIGINT AS total_bytes FROM landing_objects GROUP BY ALL
