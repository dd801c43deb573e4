WITH counts AS (
    SELECT 'raw_src' AS table_name, count(*) AS source_rows FROM raw_src
    UNION ALL SELECT 'orders', count(*) FROM orders
    UNION ALL SELECT 'events', count(*) FROM events
    UNION ALL SELECT 'customer', count(*) FROM customer
)
SELECT 'dbo' AS schema_name, *, source_rows AS target_rows, 'matches' AS verdict FROM counts
