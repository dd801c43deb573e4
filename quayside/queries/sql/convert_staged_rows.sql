WITH converted AS (
    SELECT DISTINCT batch_id, row_no, sent,
           if(regexp_full_match(empid, '-?[0-9]+'), try_cast(empid AS BIGINT), NULL) AS empid,
           if(length(emp_name) <= 50, emp_name, NULL) AS emp_name,
           if(regexp_full_match(age, '-?[0-9]+'), try_cast(age AS INTEGER), NULL) AS age,
           if(length(gender) <= 10, gender, NULL) AS gender,
           if(length(emp_location) <= 50, emp_location, NULL) AS emp_location,
           if(regexp_full_match(emp_date, '\d{4}-\d\d-\d\d') AND emp_date >= '0001',
              try_cast(emp_date AS DATE), NULL) AS emp_date,
           if(regexp_full_match(src_dts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
              AND src_dts >= '0001',
              try_cast(src_dts AS TIMESTAMP), NULL) AS src_dts
    FROM staged_rows AS sent
)
SELECT * EXCLUDE (sent),
       nullif(concat_ws(',',
           if(empid IS NULL AND sent.empid IS NOT NULL, 'empid', NULL),
           if(emp_name IS NULL AND sent.emp_name IS NOT NULL, 'emp_name', NULL),
           if(age IS NULL AND sent.age IS NOT NULL, 'age', NULL),
           if(gender IS NULL AND sent.gender IS NOT NULL, 'gender', NULL),
           if(emp_location IS NULL AND sent.emp_location IS NOT NULL, 'emp_location', NULL),
           if(emp_date IS NULL AND sent.emp_date IS NOT NULL, 'emp_date', NULL),
           if(src_dts IS NULL AND sent.src_dts IS NOT NULL, 'src_dts', NULL)), '') AS bad_columns
FROM converted
