SELECT bucket_name, object_key, task_id, files.run_no, size_bytes,
       CASE WHEN bool_or(table_state = 'cleared' AND table_events.run_no >= files.run_no) THEN 'cleared'
            WHEN bool_or(table_state = 'loaded' AND table_events.run_no > files.run_no) THEN 'replaced' END AS reason
FROM {{data_files}} AS files JOIN table_events USING (task_id, schema_name, table_name)
GROUP BY ALL
HAVING reason IS NOT NULL
