-- Loads present in a raw table with no prod ledger row for their batch and file.
SELECT 'read_events_raw' AS raw_table, batch_id, source_file, count(*) AS rows, min(last_updated_datetime) AS loaded_at
FROM read_events_raw r
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.env = 'prod' AND l.batch_id = r.batch_id AND l.file_name = r.source_file)
GROUP BY batch_id, source_file
UNION ALL
SELECT 'transaction_extract_raw' AS raw_table, batch_id, source_file, count(*) AS rows, min(last_updated_datetime) AS loaded_at
FROM transaction_extract_raw r
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.env = 'prod' AND l.batch_id = r.batch_id AND l.file_name = r.source_file)
GROUP BY batch_id, source_file
UNION ALL
SELECT 'action_extract_raw' AS raw_table, batch_id, source_file, count(*) AS rows, min(last_updated_datetime) AS loaded_at
FROM action_extract_raw r
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.env = 'prod' AND l.batch_id = r.batch_id AND l.file_name = r.source_file)
GROUP BY batch_id, source_file
UNION ALL
SELECT 'kpi_extract_raw' AS raw_table, batch_id, source_file, count(*) AS rows, min(last_updated_datetime) AS loaded_at
FROM kpi_extract_raw r
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.env = 'prod' AND l.batch_id = r.batch_id AND l.file_name = r.source_file)
GROUP BY batch_id, source_file
