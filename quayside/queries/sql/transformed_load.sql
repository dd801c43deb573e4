SELECT empid, emp_name, age, nullif(trim(emp_location, ' '), '') AS site, emp_date, src_dts,
       year(emp_date)::INTEGER AS emp_year
FROM raw_src
