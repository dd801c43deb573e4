-- Every landed record with its typed values, and the reason if it is unsound.
WITH texts AS (
    SELECT *, fields[list_position(header, 'empid')] AS empid_text,
              fields[list_position(header, 'age')] AS age_text,
              fields[list_position(header, 'emp_date')] AS date_text,
              fields[list_position(header, 'src_dts')] AS stamp_text
    FROM {{landed_lines}}
    WHERE record_no > 0
)
SELECT object_key, modified_at, record_no, record_text,
       if(regexp_full_match(empid_text, '-?[0-9]+'), try_cast(empid_text AS BIGINT), NULL) AS empid,
       fields[list_position(header, 'emp_name')] AS emp_name,
       if(regexp_full_match(age_text, '-?[0-9]+'), try_cast(age_text AS INTEGER), NULL) AS age,
       fields[list_position(header, 'gender')] AS gender,
       fields[list_position(header, 'emp_location')] AS emp_location,
       if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001',
          try_cast(date_text AS DATE), NULL) AS emp_date,
       if(regexp_full_match(stamp_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
          AND stamp_text >= '0001',
          try_cast(stamp_text AS TIMESTAMP), NULL) AS src_dts,
       fields[list_position(header, 'dept_code')] AS dept_code,
       CASE WHEN len(fields) <> len(header) THEN NULL
            WHEN empid IS NULL AND empid_text IS NOT NULL THEN 'empid'
            WHEN age IS NULL AND age_text IS NOT NULL THEN 'age'
            WHEN emp_date IS NULL AND date_text IS NOT NULL THEN 'emp_date'
            WHEN src_dts IS NULL AND stamp_text IS NOT NULL THEN 'src_dts' END AS bad_column,
       CASE WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
FROM texts
