WITH readings AS (
    SELECT DISTINCT task_id, run_no, polled_at, lower(task_status) AS task_status,
           coalesce(task_stats.progress_percent, 0) AS progress_percent
    FROM task_polls
)
SELECT *, date_sub('second', min(polled_at) OVER (PARTITION BY task_id, run_no), polled_at) AS elapsed_seconds
FROM readings
QUALIFY progress_percent > 0 AND progress_percent > coalesce(max(progress_percent) OVER (
    PARTITION BY task_id, run_no ORDER BY polled_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
