SELECT object_key, record_no, reason, bad_column, record_text FROM {{landed_records}} WHERE reason IS NOT NULL
