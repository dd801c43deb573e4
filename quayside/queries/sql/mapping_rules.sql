WITH revisions AS (
    SELECT DISTINCT task_id, revision, if(json_valid(table_mappings), table_mappings, NULL) AS valid_text
    FROM load_tasks
), lists AS (
    SELECT *, if(json_type(valid_text, '$.rules') = 'ARRAY', json_extract(valid_text, '$.rules[*]'), []) AS entries
    FROM revisions
), rules AS (
    SELECT task_id, revision, rule_no::INTEGER AS rule_no,
           entry ->> '$."rule-id"' AS rule_id,
           entry ->> '$."rule-type"' AS rule_type,
           entry ->> '$."rule-action"' AS rule_action,
           entry ->> '$."object-locator"."schema-name"' AS schema_pattern,
           entry ->> '$."object-locator"."table-name"' AS table_pattern
    FROM (SELECT *, generate_subscripts(entries, 1) AS rule_no, unnest(entries) AS entry FROM lists)
)
SELECT *, CASE WHEN rule_type IS DISTINCT FROM 'selection' THEN 'bad_type'
               WHEN schema_pattern IS NULL OR table_pattern IS NULL THEN 'bad_locator'
               WHEN (rule_action IN ('include', 'exclude')) IS NOT TRUE THEN 'bad_action' END AS problem
FROM rules
UNION ALL BY NAME
SELECT task_id, revision, 0 AS rule_no, 'no_rules' AS problem FROM lists WHERE len(entries) = 0
