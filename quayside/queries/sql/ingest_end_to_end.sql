SELECT * REPLACE (TIMESTAMP '2023-06-16 00:00:00' AS src_dts) FROM raw_src
