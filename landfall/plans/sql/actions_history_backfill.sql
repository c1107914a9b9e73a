-- Action history replayed extract by extract: one row per (key, extraction time) from the newest load,
-- kept when its digest differs from the key's previous row; valid_to is the next kept row's start.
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
picked AS (
    SELECT *, row_number() OVER (
        PARTITION BY unique_action_code, extraction_date
        ORDER BY last_updated_datetime DESC, source_file DESC, source_line ASC, batch_id DESC) AS rn
    FROM staged WHERE unique_action_code IS NOT NULL AND extraction_date IS NOT NULL 
),
lagged AS (
    SELECT *, lag(row_hash) OVER (PARTITION BY unique_action_code ORDER BY extraction_date) AS prev_hash
    FROM picked WHERE rn = 1
),
history AS (
    SELECT row_hash, extraction_date, technical_company_code, unique_action_code, collector_in_charge, action_code, action_label, origin, creation_date, expected_date, effective_date, view_date, action_type, media_type, details, auto, state, action_by, cancellation_reason, action_amount, last_updated_datetime,
           md5(unique_action_code || '|' || strftime(extraction_date, '%Y-%m-%d %H:%M:%S')) AS scd_id,
           extraction_date AS updated_at, extraction_date AS valid_from,
           lead(extraction_date) OVER (PARTITION BY unique_action_code ORDER BY extraction_date) AS valid_to
    FROM lagged WHERE prev_hash IS NULL OR prev_hash <> row_hash
)
SELECT * FROM history
