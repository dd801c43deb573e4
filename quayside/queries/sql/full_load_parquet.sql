SELECT * FROM raw_src_next
