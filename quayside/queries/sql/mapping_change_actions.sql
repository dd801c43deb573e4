WITH compared AS (
    SELECT task_id, revision,
           CASE WHEN lag(revision) OVER saves IS NULL THEN 'create'
                WHEN source_id <> lag(source_id) OVER saves OR target_bucket <> lag(target_bucket) OVER saves
                     OR instance_name <> lag(instance_name) OVER saves THEN 'recreate'
                WHEN table_mappings IS DISTINCT FROM lag(table_mappings) OVER saves THEN 'modify'
                ELSE 'keep' END AS "action",
           (SELECT lower(task_status) FROM task_polls AS poll
            WHERE poll.task_id = task.task_id AND polled_at <= saved_at
            ORDER BY polled_at DESC, run_no DESC LIMIT 1) AS status_then
    FROM (SELECT DISTINCT * FROM load_tasks) AS task
    WINDOW saves AS (PARTITION BY task_id ORDER BY revision)
)
SELECT *, ("action" IN ('recreate', 'modify') AND status_then IN ('running', 'starting')) IS TRUE AS stop_first
FROM compared
