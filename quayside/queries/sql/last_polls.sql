-- The last poll of each task's last run.
SELECT task_id, run_no, polled_at, lower(task_status) AS task_status,
       contains(stop_reason, 'FULL_LOAD_ONLY_FINISHED') IS TRUE AS load_finished
FROM task_polls
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY run_no DESC, polled_at DESC) = 1
