-- Delivered files with no ledger row of env prod under the same name.
SELECT file_id, path, file_name, modified_at FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.env = 'prod' AND l.file_name = f.file_name)
