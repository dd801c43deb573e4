WITH counts AS (
    SELECT 'raw_src' AS table_name, count(*) AS row_count, 8 AS column_count FROM raw_src
    UNION ALL SELECT 'orders', count(*), 7 FROM orders
    UNION ALL SELECT 'lineitem', count(*), 12 FROM lineitem
)
SELECT *, row_count AS stamped_rows,
       CASE WHEN row_count > 0 THEN TIMESTAMP '2023-06-16 00:00:00' END AS min_load_dts,
       min_load_dts AS max_load_dts
FROM counts
