SELECT coalesce(strftime(src_dts, '%Y-%m'), 'none') AS stamp_month,
       count(*) AS row_count, count(*) - count(empid) AS null_empids,
       min(empid) AS min_empid, max(empid) AS max_empid,
       min(emp_date) AS min_emp_date, max(emp_date) AS max_emp_date,
       min(src_dts) AS min_src_dts, max(src_dts) AS max_src_dts
FROM raw_src_next
GROUP BY ALL
