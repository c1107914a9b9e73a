-- Every row of a per-load (extraction_date, item_technical_number) group with more than one row.
SELECT * FROM (
    SELECT source_file, batch_id, source_line, extraction_date, item_technical_number,
           count(*) OVER (PARTITION BY source_file, batch_id, extraction_date, item_technical_number) AS copies
    FROM transaction_extract_raw
) WHERE copies > 1
