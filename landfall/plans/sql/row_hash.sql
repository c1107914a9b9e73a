-- MD5 of the 17 tracked action columns joined by '|', NULL as ''.
SELECT source_file, batch_id, source_line, unique_action_code, md5(concat_ws('|', coalesce(technical_company_code, ''), coalesce(collector_in_charge, ''), coalesce(action_code, ''), coalesce(action_label, ''), coalesce(origin, ''), coalesce(creation_date, ''), coalesce(expected_date, ''), coalesce(effective_date, ''), coalesce(view_date, ''), coalesce(action_type, ''), coalesce(media_type, ''), coalesce(details, ''), coalesce(auto, ''), coalesce(state, ''), coalesce(action_by, ''), coalesce(cancellation_reason, ''), coalesce(action_amount, ''))) AS row_hash
FROM action_extract_raw
