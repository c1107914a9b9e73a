-- KPI rows as delivered: first copy per (extraction_date, technical_company_number) text within each file load.
SELECT extraction_date, technical_company_number, dso_days, overdue_amount_usd, overdue_ratio, open_items_count, disputed_amount_usd, currency, last_updated_datetime FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_file, batch_id, extraction_date, technical_company_number ORDER BY source_line) AS rn
    FROM kpi_extract_raw
) WHERE rn = 1
