-- Days of 2024-01-01 .. 2024-06-29 with no prod date-ledger row.
SELECT CAST(d AS DATE) AS snapshot_date FROM range(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT snapshot_date FROM date_ledger WHERE env = 'prod')
