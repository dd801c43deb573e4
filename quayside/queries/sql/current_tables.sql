-- The tables that each source's latest scan found.
SELECT DISTINCT * FROM source_tables QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY source_id)
