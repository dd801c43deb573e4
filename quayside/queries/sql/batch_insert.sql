SELECT batch_id, count(*) AS row_count, count(bad_columns) AS bad_rows, bad_rows = 0 AS "committed",
       if(bad_rows = 0, row_count, 0) AS rows_in_table
FROM {{convert_staged_rows}}
GROUP BY batch_id
