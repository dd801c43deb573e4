WITH runs AS (
    SELECT task_id, run_no, min(polled_at) AS began_at FROM task_polls GROUP BY ALL
), endings AS (
    SELECT task_id, run_no, polled_at AS ended_at, lower(task_status) AS status, stop_reason, task_stats.*
    FROM task_polls
    WHERE status IN ('stopped', 'failed')
    QUALIFY row_number() OVER (PARTITION BY task_id, run_no ORDER BY polled_at) = 1
)
SELECT task_id, run_no,
       CASE WHEN status IS NULL THEN 'open'
            WHEN status = 'stopped' AND contains(stop_reason, 'FULL_LOAD_ONLY_FINISHED') THEN 'finished'
            ELSE status END AS outcome,
       ended_at, date_sub('second', began_at, ended_at) AS elapsed_seconds,
       tables_loaded, tables_loading, tables_queued, tables_errored,
       (outcome = 'finished' AND tables_loading = 0 AND tables_queued = 0 AND tables_errored = 0) IS TRUE AS succeeded
FROM runs LEFT JOIN endings USING (task_id, run_no)
