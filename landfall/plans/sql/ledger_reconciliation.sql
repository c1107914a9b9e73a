-- Each prod ledger entry against the delivered files and the landed rows of its batch and file.
WITH raw AS (
    SELECT batch_id, source_file, count(*) AS n FROM (
        SELECT batch_id, source_file FROM read_events_raw
        UNION ALL SELECT batch_id, source_file FROM transaction_extract_raw
        UNION ALL SELECT batch_id, source_file FROM action_extract_raw
        UNION ALL SELECT batch_id, source_file FROM kpi_extract_raw
    ) GROUP BY batch_id, source_file
)
SELECT l.file_name, l.batch_id, l.folder_name,
       EXISTS (SELECT 1 FROM feed_files f WHERE f.file_name = l.file_name) AS in_folder,
       coalesce((SELECT n FROM raw WHERE raw.batch_id = l.batch_id AND raw.source_file = l.file_name), 0)::BIGINT AS raw_rows,
       CASE WHEN EXISTS (SELECT 1 FROM feed_files f WHERE f.file_name = l.file_name)
            THEN EXISTS (SELECT 1 FROM feed_files f WHERE f.file_name = l.file_name AND f.modified_at = l.file_last_modified_timestamp)
       END AS mtime_matches
FROM file_ledger l WHERE l.env = 'prod'
