-- The live tracker report at every two-minute tick from 00:10:30 to 02:58:30 UTC: third-highest
-- half-minute sums over the five minutes before (exclusive start), identical rows once.
WITH ticks AS (SELECT range AS tick FROM range(1717373430000000, 1717383510000001, 120000000)),
matched AS (
  SELECT t.tracker, epoch_us(r.time) AS us, r.bandwidth, r.online_count
  FROM (SELECT DISTINCT * FROM live_tracker_stat) r JOIN trackers t ON contains(r.server_id, t.server_code)
),
buckets AS (
  SELECT tick, tracker, us // 30000000 AS b, sum(bandwidth) AS bw, sum(online_count) AS users
  FROM matched JOIN ticks ON us > tick - 300000000 AND us <= tick GROUP BY ALL
),
peaks AS (
  SELECT tick, tracker,
    list_sort(list(users) FILTER (WHERE users IS NOT NULL), 'DESC')[3] AS users,
    list_sort(list(bw) FILTER (WHERE bw IS NOT NULL), 'DESC')[3] AS bw
  FROM buckets GROUP BY ALL
)
SELECT make_timestamp(tick) AS tick, tracker, t.server_code, CAST(coalesce(p.users, 0) AS BIGINT) AS users,
  coalesce(p.bw, 0) / 1073741824.0 AS bandwidth_gbps
FROM trackers t CROSS JOIN ticks LEFT JOIN peaks p USING (tick, tracker)
