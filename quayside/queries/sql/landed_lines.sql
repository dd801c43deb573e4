-- Every line of the complete CSV files with its unquoted fields; the header is record 0.
WITH complete AS (
    SELECT object_key, modified_at, regexp_extract_all(file_text, '((?:[^"\n]|"[^"]*")*)\n', 1) AS lines
    FROM landed_files
    WHERE ends_with(object_key, '.csv') AND ends_with(file_text, chr(10))
      AND (length(file_text) - length(replace(file_text, '"', ''))) % 2 = 0
), numbered AS (
    SELECT object_key, modified_at, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS record_text
    FROM complete
), split AS (
    SELECT *, [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
               FOR field IN regexp_extract_all(record_text || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
    FROM numbered
)
SELECT *
FROM split
JOIN (SELECT object_key, [lower(name) FOR name IN fields] AS header FROM split WHERE record_no = 0) USING (object_key)
