SELECT task_id, schema_name, table_name, run_no,
       last(table_state ORDER BY event_at, event_id) AS last_state,
       count(DISTINCT event_id) FILTER (table_state = 'loading') AS attempts
FROM table_events JOIN {{last_polls}} USING (task_id, run_no)
WHERE task_status = 'stopped' AND NOT load_finished
GROUP BY ALL
HAVING last_state <> 'loaded'
