SELECT 'documents' AS table_name, doc_id AS row_id, source AS origin, text AS body FROM documents
UNION ALL SELECT 'pages', page_id, url, html FROM pages
