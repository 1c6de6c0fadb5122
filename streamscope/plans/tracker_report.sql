-- Per live tracker at 2024-06-03 02:00:30 UTC: third-highest 30-second bucket sums of users
-- and bandwidth over the five minutes before (exclusive start), identical rows once.
WITH rows AS (
  SELECT DISTINCT * FROM live_tracker_stat
  WHERE time > TIMESTAMPTZ '2024-06-03 01:55:30+00' AND time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
),
matched AS (
  SELECT t.tracker, r.* FROM rows r JOIN trackers t ON contains(r.server_id, t.server_code)
),
buckets AS (
  SELECT tracker, epoch_us(time) // 30000000 AS b, sum(bandwidth) AS bw, sum(online_count) AS users
  FROM matched GROUP BY ALL
),
peaks AS (
  SELECT tracker,
    list_sort(list(users) FILTER (WHERE users IS NOT NULL), 'DESC')[3] AS users,
    list_sort(list(bw) FILTER (WHERE bw IS NOT NULL), 'DESC')[3] AS bw
  FROM buckets GROUP BY ALL
)
SELECT t.tracker, t.server_code, CAST(coalesce(p.users, 0) AS BIGINT) AS users,
  coalesce(p.bw, 0) / 1073741824.0 AS bandwidth_gbps
FROM trackers t LEFT JOIN peaks p USING (tracker)
