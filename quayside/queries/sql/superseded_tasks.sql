WITH current_settings AS (
    SELECT DISTINCT * FROM load_tasks QUALIFY revision = max(revision) OVER (PARTITION BY task_id)
)
SELECT task_id, source_id, target_bucket,
       first(task_id) OVER (PARTITION BY source_id, target_bucket ORDER BY saved_at DESC, task_id DESC) AS replaced_by,
       (task_status IN ('running', 'starting')) IS TRUE AS stop_first
FROM current_settings LEFT JOIN {{last_polls}} USING (task_id)
QUALIFY task_id <> replaced_by
