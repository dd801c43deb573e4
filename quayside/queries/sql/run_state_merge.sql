WITH saved AS {{readable_states}}, all_entries AS (
    SELECT deployment_id, section.key AS resource_type, entry.key AS entry_key, entry.value ->> '$' AS entry_value
    FROM saved, json_each(resources) AS section, json_each(section.value) AS entry
    WHERE section.type = 'OBJECT'
    UNION ALL BY NAME
    SELECT deployment_id, resource_type, unnest(entries, recursive := true),
           updated_at, update_id, generate_subscripts(entries, 1) AS entry_no
    FROM state_updates
    WHERE resource_type <> 'last_run'
), last_entries AS (
    SELECT * FROM all_entries
    WHERE entry_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id, resource_type, entry_key
        ORDER BY updated_at DESC NULLS LAST, update_id DESC, entry_no DESC) = 1
)
SELECT deployment_id, resource_type, entry_key, entry_value, coalesce(last_update, last_run) AS last_run
FROM last_entries
LEFT JOIN saved USING (deployment_id)
LEFT JOIN (SELECT deployment_id, max(updated_at) AS last_update FROM state_updates GROUP BY ALL) USING (deployment_id)
WHERE entry_value IS NOT NULL
