-- Files a 2024-07-01 prod run loads per feed, with their load order within the feed.
WITH listed AS (
    SELECT * FROM feed_files WHERE size_bytes > 0 AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), recent AS (
    SELECT * FROM listed
    WHERE (feed IN ('readership_csv', 'readership_zip', 'readership_csv_segment') AND modified_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 7 DAY)
       OR (feed IN ('readership_xlsx_banner', 'readership_xlsx_spacer') AND modified_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 7 DAY)
       OR (feed IN ('transaction', 'actions', 'kpi', 'other') AND modified_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 20 DAY)
), unseen AS (
    SELECT * FROM recent r WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.env = 'prod' AND l.file_name = r.file_name)
), named AS (
    SELECT * FROM unseen
    WHERE (feed = 'readership_csv' AND contains(file_name, 'readership'))
       OR (feed = 'readership_csv_segment' AND NOT (file_name IN ('.', '..', 'HistoricalEquityResearch_stats.csv') OR ends_with(file_name, '.dat') OR regexp_matches(lower(file_name), 'january|february|march|april|may|june|july|august|september|october|november|december')))
       OR feed IN ('readership_zip', 'readership_xlsx_banner', 'readership_xlsx_spacer')
       OR (feed IN ('transaction', 'actions', 'kpi', 'other')
           AND (contains(file_name, 'Transaction') OR contains(file_name, 'Actions') OR contains(file_name, 'KPI')))
)
SELECT feed, file_id, file_name, CAST(row_number() OVER (PARTITION BY feed ORDER BY modified_at, path) AS INTEGER) AS load_order
FROM named
