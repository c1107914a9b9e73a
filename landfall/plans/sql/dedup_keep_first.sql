-- First row in file order per (extraction_date, item_technical_number) text within each file load.
SELECT source_file, batch_id, source_line, extraction_date, item_technical_number FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_file, batch_id, extraction_date, item_technical_number ORDER BY source_line) AS rn
    FROM transaction_extract_raw
) WHERE rn = 1
