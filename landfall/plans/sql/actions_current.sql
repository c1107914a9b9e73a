-- Newest staged row per unique_action_code; NULL extraction time ranks first.
WITH staged AS (
    SELECT CAST(strptime(extraction_date, '%d/%m/%Y %H:%M:%S') AS TIMESTAMP) AS extraction_date, technical_company_code, unique_action_code, collector_in_charge, action_code, action_label, origin, creation_date, expected_date, effective_date, view_date, action_type, media_type, details, auto, state, action_by, cancellation_reason, action_amount,
           last_updated_datetime, batch_id, source_file, source_line,
           md5(concat_ws('|', coalesce(technical_company_code, ''), coalesce(collector_in_charge, ''), coalesce(action_code, ''), coalesce(action_label, ''), coalesce(origin, ''), coalesce(creation_date, ''), coalesce(expected_date, ''), coalesce(effective_date, ''), coalesce(view_date, ''), coalesce(action_type, ''), coalesce(media_type, ''), coalesce(details, ''), coalesce(auto, ''), coalesce(state, ''), coalesce(action_by, ''), coalesce(cancellation_reason, ''), coalesce(action_amount, ''))) AS row_hash
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_file, batch_id, extraction_date, unique_action_code ORDER BY source_line) AS rn
        FROM action_extract_raw
    ) WHERE rn = 1
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY unique_action_code
        ORDER BY extraction_date DESC NULLS FIRST, last_updated_datetime DESC, source_file DESC, source_line ASC, batch_id DESC) AS rn
    FROM staged
)
SELECT extraction_date, technical_company_code, unique_action_code, collector_in_charge, action_code, action_label, origin, creation_date, expected_date, effective_date, view_date, action_type, media_type, details, auto, state, action_by, cancellation_reason, action_amount, last_updated_datetime FROM ranked WHERE rn = 1
