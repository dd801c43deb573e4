SELECT deployment_id, resources IS NOT NULL AS readable, last_run,
       resources ->> '$.database.instance_id' AS instance_id,
       resources ->> '$.database.endpoint' AS endpoint,
       resources ->> '$.storage.bucket_name' AS bucket_name,
       coalesce(instance_id, '') <> '' AND coalesce(endpoint, '') <> '' AS reuse_source,
       coalesce(bucket_name, '') <> '' AS reuse_bucket
FROM run_states LEFT JOIN {{readable_states}} USING (deployment_id)
