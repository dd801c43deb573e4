WITH copies AS (
    SELECT * FROM table_events
    WHERE table_state IN ('loaded', 'cleared')
    QUALIFY row_number() OVER (PARTITION BY task_id, schema_name, table_name ORDER BY event_at DESC, event_id DESC) = 1
), files AS (
    SELECT task_id, run_no, schema_name, table_name, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes
    FROM {{data_files}}
    GROUP BY ALL
)
SELECT task_id, schema_name, table_name, run_no, event_at AS loaded_at, rows_loaded,
       (SELECT count(DISTINCT e.event_id) FROM table_events AS e
        WHERE e.task_id = copies.task_id AND e.schema_name = copies.schema_name AND e.table_name = copies.table_name
          AND e.table_state = 'errored'
          AND (e.event_at, e.event_id) > (copies.event_at, copies.event_id)) AS errors_since,
       coalesce(file_count, 0) AS file_count, coalesce(total_bytes, 0) AS total_bytes
FROM copies LEFT JOIN files USING (task_id, run_no, schema_name, table_name)
WHERE table_state = 'loaded'
