-- Newest staged KPI row per company (NULL extraction time first), values as delivered.
WITH staged AS (
    SELECT *, strptime(extraction_date, '%d/%m/%Y %H:%M:%S') AS extracted, row_number() OVER (
        PARTITION BY source_file, batch_id, extraction_date, technical_company_number ORDER BY source_line) AS copy
    FROM kpi_extract_raw
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY technical_company_number
        ORDER BY extracted DESC NULLS FIRST, last_updated_datetime DESC, source_file DESC, source_line ASC, batch_id DESC) AS rn
    FROM staged WHERE copy = 1
)
SELECT extraction_date, technical_company_number, dso_days, overdue_amount_usd, overdue_ratio, open_items_count, disputed_amount_usd, currency, last_updated_datetime
FROM ranked WHERE rn = 1
