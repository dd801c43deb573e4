SELECT target_bucket AS bucket_name,
       count(object_key) > 0 AS bucket_listed,
       count(*) FILTER (starts_with(object_key, 'landing/')) > 0 AS folder_exists,
       count(*) FILTER (starts_with(object_key, 'landing/') AND size_bytes > 0) > 0 AS has_data,
       if(folder_exists, NULL, 'landing/empty.txt') AS marker_key
FROM (SELECT DISTINCT target_bucket FROM load_tasks)
LEFT JOIN target_objects ON target_objects.bucket_name = target_bucket
GROUP BY target_bucket
