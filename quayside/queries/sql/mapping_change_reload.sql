SELECT 1 AS run_no, 'customer' AS table_name, count(*) AS rows_written, false AS is_live FROM customer
UNION ALL SELECT 2, 'customer', count(*), true FROM customer
UNION ALL SELECT 2, 'orders', count(*), true FROM orders
UNION ALL SELECT 3, 'raw_src', count(*), true FROM raw_src
