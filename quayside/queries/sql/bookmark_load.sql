SELECT *, NULL::VARCHAR AS dept_code, 1 AS run_no FROM raw_src
UNION ALL
SELECT *, 2 FROM raw_src_next WHERE src_dts > coalesce((SELECT max(src_dts) FROM raw_src), '-infinity')
