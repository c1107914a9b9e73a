-- Listed files: every delivered file except empty ones and names starting with _ or .
SELECT path, file_name, modified_at AS mtime FROM feed_files
WHERE size_bytes > 0 AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
