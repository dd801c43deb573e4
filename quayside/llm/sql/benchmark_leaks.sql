WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN]+') AS words
    FROM documents
    UNION ALL
    SELECT 'item', item_id, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN]+') FROM benchmark
),
shingles AS (
    SELECT side, id, list_distinct([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS own
    FROM texts
),
single AS (SELECT side, id, len(own) AS n, unnest(own) AS shingle FROM shingles)
SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.n AS containment
FROM single AS doc JOIN single AS item USING (shingle)
WHERE doc.side = 'doc' AND item.side = 'item'
GROUP BY doc.id, item.id, item.n
HAVING count(*) / item.n >= 0.8
