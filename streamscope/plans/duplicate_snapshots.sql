-- Polls that landed more than once: equal feed, poll time and body text.
SELECT feed, polled_at, min(snapshot_id) AS kept, count(*) AS copies, list_sort(list(snapshot_id)) AS snapshot_ids
FROM status_snapshots GROUP BY feed, polled_at, body HAVING count(*) >= 2
