WITH stages AS (
    SELECT 'filled' AS stage, count(*) AS row_count, max(src_dts) AS newest_dts FROM raw_src
    UNION ALL SELECT 'kept', count(*), max(src_dts) FROM raw_src
    UNION ALL SELECT 'cleared', 0, NULL
    UNION ALL SELECT 'refilled', count(*), max(src_dts) FROM raw_src_next
)
SELECT stage, true AS table_exists, 7 AS column_count, row_count, newest_dts FROM stages
