SELECT empid, emp_name, age, gender, emp_location, emp_date, TIMESTAMP '2023-06-16 00:00:00' AS src_dts
FROM {{convert_staged_rows}}
WHERE bad_columns IS NULL OR bad_columns = 'src_dts'
