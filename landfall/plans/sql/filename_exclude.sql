-- Statistics-feed name rule: dot entries, the history file, .dat files and month names are rejected.
SELECT file_id, file_name, (file_name IN ('.', '..', 'HistoricalEquityResearch_stats.csv') OR ends_with(file_name, '.dat') OR regexp_matches(lower(file_name), 'january|february|march|april|may|june|july|august|september|october|november|december')) AS rejected
FROM feed_files WHERE feed = 'readership_csv_segment'
