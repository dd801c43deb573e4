WITH seen AS (
    SELECT source_id, schema_name, table_name, min(scanned_at) AS first_seen, max(scanned_at) AS last_seen
    FROM source_tables
    GROUP BY ALL
), dated AS (
    SELECT *, (SELECT min(scanned_at) FROM source_tables AS later
               WHERE later.source_id = seen.source_id AND later.scanned_at > seen.last_seen) AS deprecated_at
    FROM seen
), known AS (
    SELECT *, to_json(table_columns) IS DISTINCT FROM lag(to_json(table_columns))
                  OVER (PARTITION BY source_id, schema_name, table_name ORDER BY scanned_at) AS differs
    FROM source_tables
    WHERE table_columns IS NOT NULL
), described AS (
    SELECT source_id, schema_name, table_name, count(*) FILTER (differs) AS changes,
           arg_max(coalesce(array_to_string([c.column_name FOR c IN table_columns], ','), ''),
                   scanned_at) AS column_names
    FROM known
    GROUP BY source_id, schema_name, table_name
)
SELECT source_id, schema_name, table_name, first_seen, last_seen,
       deprecated_at IS NOT NULL AS deprecated, deprecated_at,
       coalesce(changes, 0)::INTEGER AS "versions", column_names
FROM dated LEFT JOIN described USING (source_id, schema_name, table_name)
