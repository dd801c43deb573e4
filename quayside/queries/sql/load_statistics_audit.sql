WITH last_events AS (
    SELECT * FROM table_events
    WHERE table_state IN ('queued', 'loading', 'loaded', 'errored')
    QUALIFY row_number() OVER (
        PARTITION BY task_id, run_no, schema_name, table_name ORDER BY event_at DESC, event_id DESC) = 1
), counted AS (
    SELECT task_id, run_no,
           count(*) FILTER (table_state = 'loaded') AS n_loaded, count(*) FILTER (table_state = 'loading') AS n_loading,
           count(*) FILTER (table_state = 'queued') AS n_queued, count(*) FILTER (table_state = 'errored') AS n_errored,
           (100 * n_loaded // count(*))::INTEGER AS percent_done,
           coalesce(sum(rows_loaded) FILTER (table_state = 'loaded'), 0)::BIGINT AS total_rows
    FROM last_events
    GROUP BY task_id, run_no
), reported AS (
    SELECT task_id, run_no, polled_at, task_stats.* FROM task_polls
    WHERE task_stats IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id, run_no ORDER BY polled_at DESC) = 1
)
SELECT counted.*,
       CASE WHEN polled_at IS NOT NULL
            THEN (n_loading = tables_loading AND n_queued = tables_queued AND n_errored = tables_errored) IS TRUE
       END AS agrees
FROM counted LEFT JOIN reported USING (task_id, run_no)
