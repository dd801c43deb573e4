WITH later AS (
    SELECT * EXCLUDE (dept_code) FROM raw_src_next
), tagged AS (
    SELECT empid, 'before' AS tag FROM raw_src
    UNION ALL SELECT empid, 'after' FROM later
    UNION ALL SELECT empid, 'removed' FROM (FROM raw_src EXCEPT ALL FROM later)
    UNION ALL SELECT empid, 'added' FROM (FROM later EXCEPT ALL FROM raw_src)
), counted AS (
    SELECT empid, count(*) FILTER (tag = 'before') AS rows_before, count(*) FILTER (tag = 'after') AS rows_after,
           count(*) FILTER (tag = 'removed') AS rows_removed, count(*) FILTER (tag = 'added') AS rows_added
    FROM tagged
    GROUP BY empid
)
SELECT empid,
       CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'deleted' ELSE 'changed' END AS change_type,
       rows_before, rows_after, rows_removed, rows_added
FROM counted
WHERE rows_removed > 0 OR rows_added > 0
