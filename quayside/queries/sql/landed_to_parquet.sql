SELECT empid, emp_name, age, gender, emp_location, emp_date, src_dts, dept_code
FROM {{landed_records}}
WHERE reason IS NULL
  AND object_key IN (SELECT min(object_key) FROM landed_files WHERE ends_with(object_key, '.csv') GROUP BY file_text)
