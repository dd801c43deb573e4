-- How often the source and the sound landed records hold each distinct row.
SELECT * EXCLUDE (in_source),
       count(*) FILTER (in_source) AS source_count, count(*) FILTER (NOT in_source) AS target_count
FROM (SELECT *, true AS in_source FROM raw_src UNION ALL SELECT *, false FROM {{warehouse_replace}})
GROUP BY ALL
