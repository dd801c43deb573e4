WITH passed_over AS (
    SELECT * EXCLUDE (dept_code) FROM raw_src_next
    WHERE src_dts IS NULL OR src_dts <= (SELECT max(src_dts) FROM raw_src)
), differences AS (
    SELECT *, 'stale' AS kind FROM (FROM raw_src EXCEPT ALL FROM passed_over)
    UNION ALL
    SELECT *, CASE WHEN src_dts IS NULL THEN 'null_stamp'
                   WHEN src_dts = (SELECT max(src_dts) FROM raw_src) THEN 'tie'
                   ELSE 'late' END
    FROM (FROM passed_over EXCEPT ALL FROM raw_src)
)
SELECT *, count(*) AS copies FROM differences GROUP BY ALL
