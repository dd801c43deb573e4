SELECT bucket_name, regexp_replace(object_key, '[^/]*$', '') AS folder,
       count(*) AS object_count, count(*) FILTER (size_bytes = 0) AS empty_objects,
       sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes, max(modified_at) AS newest_at
FROM (SELECT DISTINCT * FROM target_objects)
WHERE starts_with(object_key, 'landing/')
GROUP BY ALL
