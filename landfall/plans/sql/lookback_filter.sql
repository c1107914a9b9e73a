-- Files inside their feed's lookback window before 2024-07-01 00:00:00 UTC.
SELECT file_id, feed, file_name, modified_at FROM feed_files
WHERE (feed IN ('readership_csv', 'readership_zip', 'readership_csv_segment') AND modified_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 7 DAY)
   OR (feed IN ('readership_xlsx_banner', 'readership_xlsx_spacer') AND modified_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 7 DAY)
   OR (feed IN ('transaction', 'actions', 'kpi', 'other') AND modified_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 20 DAY)
