SELECT object_key,
       CASE WHEN modified_at < TIMESTAMP '2024-06-02' THEN 1
            WHEN modified_at < TIMESTAMP '2024-06-03' THEN 2
            ELSE 3 END AS run_no,
       count(*) AS row_count, max(src_dts) AS newest_dts
FROM {{landed_records}}
WHERE reason IS NULL
GROUP BY ALL
