WITH scans AS (
    SELECT *, lag(scanned_at) OVER in_time AS previous_scan, lead(scanned_at) OVER in_time AS next_scan
    FROM (SELECT DISTINCT source_id, scanned_at FROM source_tables)
    WINDOW in_time AS (PARTITION BY source_id ORDER BY scanned_at)
), sightings AS (
    SELECT DISTINCT * FROM source_tables JOIN scans USING (source_id, scanned_at)
), pairs AS (
    SELECT *
    FROM (SELECT source_id, next_scan AS scanned_at, schema_name, table_name, table_columns AS olds, true AS was_there
          FROM sightings WHERE next_scan IS NOT NULL)
    FULL JOIN (SELECT source_id, scanned_at, schema_name, table_name, table_columns AS news, true AS is_there
               FROM sightings WHERE previous_scan IS NOT NULL)
    USING (source_id, scanned_at, schema_name, table_name)
), old_columns AS (
    SELECT source_id, scanned_at, schema_name, table_name, unnest(olds, recursive := true)
    FROM pairs WHERE news IS NOT NULL
), new_columns AS (
    SELECT source_id, scanned_at, schema_name, table_name, unnest(news, recursive := true)
    FROM pairs WHERE olds IS NOT NULL
)
SELECT source_id, scanned_at, schema_name, table_name, column_name,
       CASE WHEN o.column_name IS NULL THEN 'column_added'
            WHEN n.column_name IS NULL THEN 'column_dropped'
            ELSE 'column_changed' END AS change_type,
       o.data_type AS old_type, o.max_length AS old_length, n.data_type AS new_type, n.max_length AS new_length
FROM old_columns AS o FULL JOIN new_columns AS n USING (source_id, scanned_at, schema_name, table_name, column_name)
WHERE o.column_name IS NULL OR n.column_name IS NULL OR o.data_type IS DISTINCT FROM n.data_type
   OR o.max_length IS DISTINCT FROM n.max_length OR o.is_nullable IS DISTINCT FROM n.is_nullable
UNION ALL BY NAME
SELECT source_id, scanned_at, schema_name, table_name, if(is_there, 'table_added', 'table_dropped') AS change_type
FROM pairs
WHERE was_there IS NULL OR is_there IS NULL
