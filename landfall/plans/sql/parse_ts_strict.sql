-- Each distinct landed extraction-time text, parsed day first (the data holds no invalid text).
SELECT raw, CAST(strptime(raw, '%d/%m/%Y %H:%M:%S') AS TIMESTAMP) AS parsed
FROM (SELECT DISTINCT extraction_date AS raw FROM transaction_extract_raw)
