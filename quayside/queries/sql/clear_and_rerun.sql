WITH counts AS (
    SELECT 'raw_src' AS table_name, count(*) AS source_rows FROM raw_src
    UNION ALL SELECT 'customer', count(*) FROM customer
)
SELECT 'loaded' AS stage, *, source_rows AS target_rows, true AS has_files FROM counts
UNION ALL SELECT 'cleared', *, 0, false FROM counts
UNION ALL SELECT 'rerun', *, source_rows, true FROM counts
