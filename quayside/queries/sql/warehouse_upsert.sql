WITH deliveries AS (
    SELECT *, NULL::VARCHAR AS dept_code, 1 AS delivery_no FROM raw_src
    UNION ALL SELECT *, 2 FROM raw_src_next
), candidates AS (
    SELECT * FROM deliveries
    WHERE empid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_no, empid
        ORDER BY src_dts DESC NULLS LAST, emp_date DESC NULLS LAST, emp_name DESC NULLS LAST, age DESC NULLS LAST,
                 gender DESC NULLS LAST, emp_location DESC NULLS LAST, dept_code DESC NULLS LAST) = 1
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY empid ORDER BY src_dts DESC NULLS LAST, delivery_no) = 1
