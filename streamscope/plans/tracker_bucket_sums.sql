-- Per live tracker and 30-second bucket: raw sums over distinct rows.
WITH rows AS (SELECT DISTINCT * FROM live_tracker_stat)
SELECT t.tracker, make_timestamp((epoch_us(r.time) // 30000000) * 30000000) AS bucket, count(*) AS rows,
  sum(r.bandwidth) AS bandwidth, sum(r.online_count) AS users
FROM rows r JOIN trackers t ON contains(r.server_id, t.server_code) GROUP BY ALL
