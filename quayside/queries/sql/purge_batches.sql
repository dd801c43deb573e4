WITH batched AS (
    SELECT *, ((row_number() OVER (PARTITION BY bucket_name ORDER BY object_key) + 999) // 1000)::INTEGER AS batch_no
    FROM (SELECT DISTINCT * FROM target_objects)
)
SELECT bucket_name, batch_no, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
       min(object_key) AS first_key, max(object_key) AS last_key,
       batch_no = max(batch_no) OVER (PARTITION BY bucket_name) AS is_last
FROM batched
GROUP BY bucket_name, batch_no
