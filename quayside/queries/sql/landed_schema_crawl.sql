WITH lines AS {{landed_lines}}, named AS (
    SELECT column_name, count(DISTINCT object_key) AS file_count
    FROM (SELECT object_key, unnest(header) AS column_name FROM lines WHERE record_no = 0)
    GROUP BY column_name
), cells AS (
    SELECT unnest(header) AS column_name, unnest(fields) AS cell
    FROM lines
    WHERE record_no > 0 AND len(fields) = len(header)
), kinds AS (
    SELECT column_name,
           CASE WHEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN cell < '0001' THEN 'string'
                WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND try_cast(cell AS DATE) IS NOT NULL THEN 'date'
                WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                     AND try_cast(cell AS TIMESTAMP) IS NOT NULL THEN 'timestamp_ntz'
                ELSE 'string' END AS kind,
           count(*) AS cell_count
    FROM cells
    WHERE cell <> ''
    GROUP BY ALL
)
SELECT column_name, file_count, coalesce(sum(cell_count), 0)::BIGINT AS value_count,
       coalesce(first(kind ORDER BY cell_count DESC, kind), 'string') AS inferred_type,
       coalesce(sum(cell_count) - max(cell_count), 0)::BIGINT AS other_kind_count
FROM named LEFT JOIN kinds USING (column_name)
GROUP BY column_name, file_count
