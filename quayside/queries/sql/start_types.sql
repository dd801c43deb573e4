SELECT task_id, run_no AS last_run_no, coalesce(task_status, 'ready') AS last_status,
       CASE last_status WHEN 'stopped' THEN if(load_finished, 'reload-target', 'resume-processing')
                        WHEN 'running' THEN NULL
                        ELSE 'start-replication' END AS start_type
FROM (SELECT DISTINCT task_id FROM load_tasks) LEFT JOIN {{last_polls}} USING (task_id)
