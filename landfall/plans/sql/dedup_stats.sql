-- Per open-item file load: rows, rows in repeated key groups, groups, and rows removed by keeping the first.
WITH g AS (
    SELECT source_file, batch_id, count(*) AS n
    FROM transaction_extract_raw GROUP BY source_file, batch_id, extraction_date, item_technical_number
)
SELECT source_file, batch_id, sum(n)::BIGINT AS initial,
       sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS duplicated,
       (sum(n) - count(*))::BIGINT AS removed, count(*)::BIGINT AS final
FROM g GROUP BY source_file, batch_id
