WITH elements AS (
    SELECT *, len(table_columns)::INTEGER AS list_length,
           unnest(CASE WHEN list_length > 0 THEN range(1, list_length + 1) ELSE [NULL] END)::INTEGER AS ordinal
    FROM source_tables
)
SELECT source_id, scanned_at, schema_name, table_name, list_length, ordinal, unnest(table_columns[ordinal])
FROM elements
