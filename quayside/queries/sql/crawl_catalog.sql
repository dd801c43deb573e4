WITH published AS (
    SELECT crawler_name, source_id, schema_name, table_name, generate_subscripts(table_columns, 1)::INTEGER AS ordinal,
           catalog_db, unnest(table_columns, recursive := true)
    FROM (SELECT *, db_name || '/' || table_name AS table_path FROM {{current_tables}})
    JOIN crawl_configs ON table_path LIKE regexp_replace(include_path, '[!_]', '!\0', 'g') ESCAPE '!'
    WHERE list_bool_or([table_path LIKE regexp_replace(excluded, '[!_]', '!\0', 'g') ESCAPE '!'
                        FOR excluded IN exclusions]) IS NOT TRUE
)
SELECT * EXCLUDE (is_nullable),
       CASE upper(data_type) WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                             WHEN 'DATE' THEN 'date' WHEN 'DATETIME' THEN 'timestamp_ntz' END AS spark_type
FROM published
