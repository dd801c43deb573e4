WITH shapes AS (
    SELECT object_key, max(record_no) AS record_count, max(len(header))::INTEGER AS column_count
    FROM {{landed_lines}}
    GROUP BY object_key
), judged AS (
    SELECT *, CASE WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
                   WHEN record_count IS NULL THEN 'cut'
                   WHEN record_count = 0 THEN 'header_only'
                   ELSE 'ok' END AS verdict
    FROM landed_files LEFT JOIN shapes USING (object_key)
)
SELECT object_key, strlen(file_text) AS size_bytes, verdict, record_count, column_count,
       if(verdict = 'ok', nullif(min(object_key) OVER (PARTITION BY verdict, file_text), object_key), NULL) AS copy_of
FROM judged
