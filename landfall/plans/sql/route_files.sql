-- Receivables files routed by the first table name in the file name, for selector Actions.
WITH r AS (
    SELECT file_id, file_name,
           CASE WHEN contains(file_name, 'Transaction') THEN 'Transaction'
                WHEN contains(file_name, 'Actions') THEN 'Actions'
                WHEN contains(file_name, 'KPI') THEN 'KPI' END AS target
    FROM feed_files WHERE starts_with(path, 'landing/extracts/')
)
SELECT file_id, file_name, target,
       CASE target WHEN 'Transaction' THEN ['extraction_date', 'item_technical_number']
                   WHEN 'Actions' THEN ['extraction_date', 'unique_action_code']
                   ELSE ['extraction_date', 'technical_company_number'] END AS dedup_key
FROM r WHERE target IS NOT NULL AND contains(file_name, 'Actions')
