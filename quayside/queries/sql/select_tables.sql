WITH rules AS (
    SELECT *, count(problem) OVER (PARTITION BY task_id) = 0 AS usable
    FROM (SELECT task_id, max(revision) AS revision, arg_max(source_id, revision) AS source_id
          FROM load_tasks GROUP BY ALL)
    JOIN {{mapping_rules}} USING (task_id, revision)
), named AS (
    SELECT task_id, schema_name, table_name, 'selected' AS outcome, row_estimate, rule_action
    FROM rules JOIN {{current_tables}} USING (source_id)
    WHERE usable
      AND schema_name LIKE regexp_replace(schema_pattern, '[!_]', '!\0', 'g') ESCAPE '!'
      AND table_name LIKE regexp_replace(table_pattern, '[!_]', '!\0', 'g') ESCAPE '!'
), selected AS (
    SELECT * EXCLUDE (rule_action) FROM named WHERE rule_action = 'include'
    EXCEPT SELECT * EXCLUDE (rule_action) FROM named WHERE rule_action = 'exclude'
)
SELECT * FROM selected
UNION ALL BY NAME
SELECT DISTINCT task_id, if(usable, 'no_match', 'bad_mapping') AS outcome FROM rules ANTI JOIN selected USING (task_id)
