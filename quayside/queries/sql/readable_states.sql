-- The state documents that are valid JSON with a resources object.
SELECT deployment_id, json_extract(valid_text, '$.resources') AS resources,
       try_cast(valid_text ->> '$.last_run' AS TIMESTAMP) AS last_run
FROM (SELECT deployment_id, if(json_valid(state_json), state_json, NULL) AS valid_text FROM run_states)
WHERE json_type(valid_text, '$.resources') = 'OBJECT'
