-- Per extract day, buyer and lateness bucket: items in -PB payment centres and the amount still due.
WITH staged AS (
    SELECT *, strptime(extraction_date, '%d/%m/%Y %H:%M:%S') AS extracted, row_number() OVER (
        PARTITION BY source_file, batch_id, extraction_date, item_technical_number ORDER BY source_line) AS copy
    FROM transaction_extract_raw
),
ranked AS (
    SELECT *, CAST(extracted AS DATE) AS extract_day, row_number() OVER (
        PARTITION BY item_technical_number, CAST(extracted AS DATE)
        ORDER BY extracted DESC, last_updated_datetime DESC, source_file DESC, source_line ASC, batch_id DESC) AS rn
    FROM staged WHERE copy = 1 AND item_technical_number IS NOT NULL AND extracted IS NOT NULL
)
SELECT extract_day, technical_buyer_code, items_late_delays, count(*) AS items,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(remaining_amount_in_accounting_currency_, '-?[0-9]+(\.[0-9]+)?')
                              THEN TRY_CAST(remaining_amount_in_accounting_currency_ AS DECIMAL(38,6)) END), 0) AS DECIMAL(38,6)) AS amount_due
FROM ranked WHERE rn = 1 AND technical_payment_center_code LIKE '%-PB'
GROUP BY ALL
