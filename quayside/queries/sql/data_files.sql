-- The tagged objects at landing/SCHEMA/TABLE/FILE.
SELECT DISTINCT *, split_part(object_key, '/', 2) AS schema_name, split_part(object_key, '/', 3) AS table_name
FROM target_objects
WHERE regexp_full_match(object_key, 'landing(/[^/]*){3}') AND task_id IS NOT NULL AND run_no IS NOT NULL
