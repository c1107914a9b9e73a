-- Report days with at least two successful fetches whose payloads are not all identical.
SELECT advertisable_eid, snapshot_date, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ad_report_days WHERE http_status = 200 AND payload IS NOT NULL
GROUP BY advertisable_eid, snapshot_date
HAVING count(*) >= 2 AND count(DISTINCT payload) > 1
