-- The nine on-demand figures at 2024-06-03 02:00:30 UTC: third-highest minute totals over
-- the trailing 10 minutes, 0 when fewer than three minutes or any of the 11 minutes is empty.
WITH base AS (
  SELECT *, epoch_us(time) // 60000000 AS m,
    CASE WHEN fleet = 'pm' THEN coalesce(contains(dev_type, 'MOBILE') OR contains(dev_type, 'mfc-mobile'), false)
         ELSE coalesce(contains(dev_type, 'MOBILE'), false) END AS mobile
  FROM vod_server_stat
  WHERE env_id = 'PROD' AND server_brand = 'all'
    AND time >= TIMESTAMPTZ '2024-06-03 01:50:30+00' AND time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
),
firsts AS (
  SELECT fleet, server_id, m,
    first(out_bw_bps ORDER BY time, out_bw_bps DESC) FILTER (WHERE out_bw_bps IS NOT NULL) AS bw,
    first(online_user_count ORDER BY time, online_user_count DESC) FILTER (WHERE online_user_count IS NOT NULL) AS users,
    first(out_bw_bps ORDER BY time, out_bw_bps DESC) FILTER (WHERE out_bw_bps IS NOT NULL AND mobile) AS mbw,
    first(online_user_count ORDER BY time, online_user_count DESC) FILTER (WHERE online_user_count IS NOT NULL AND mobile) AS musers
  FROM base GROUP BY ALL
),
sums AS (
  SELECT fleet, m, sum(bw) AS bw, sum(users) AS users, sum(mbw) AS mbw, sum(musers) AS musers FROM firsts GROUP BY ALL
),
peaks AS (
  SELECT fleet,
    CASE WHEN count(bw) < 11 THEN 0 ELSE coalesce(list_sort(list(bw) FILTER (WHERE bw IS NOT NULL), 'DESC')[3], 0) END AS bw,
    CASE WHEN count(users) < 11 THEN 0 ELSE coalesce(list_sort(list(users) FILTER (WHERE users IS NOT NULL), 'DESC')[3], 0) END AS users,
    CASE WHEN count(mbw) < 11 THEN 0 ELSE coalesce(list_sort(list(mbw) FILTER (WHERE mbw IS NOT NULL), 'DESC')[3], 0) END AS mbw,
    CASE WHEN count(musers) < 11 THEN 0 ELSE coalesce(list_sort(list(musers) FILTER (WHERE musers IS NOT NULL), 'DESC')[3], 0) END AS musers
  FROM sums GROUP BY ALL
),
trk AS (
  SELECT server_id, epoch_us(time) // 60000000 AS m,
    first(online_user_count ORDER BY time, online_user_count DESC) FILTER (WHERE online_user_count IS NOT NULL) AS users
  FROM vod_tracker_stat
  WHERE env_id = 'PROD' AND time >= TIMESTAMPTZ '2024-06-03 01:50:30+00' AND time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
  GROUP BY ALL
),
trk_sums AS (SELECT m, sum(users) AS users FROM trk GROUP BY ALL),
trk_peak AS (
  SELECT CASE WHEN count(users) < 11 THEN 0 ELSE coalesce(list_sort(list(users) FILTER (WHERE users IS NOT NULL), 'DESC')[3], 0) END AS users
  FROM trk_sums
),
metrics AS (
  SELECT f.fleet || '_bandwidth' AS metric, coalesce(p.bw, 0) / 1073741824.0 AS value FROM (VALUES ('pm'), ('mrt')) f(fleet) LEFT JOIN peaks p USING (fleet)
  UNION ALL SELECT f.fleet || '_users', CAST(coalesce(p.users, 0) AS DOUBLE) FROM (VALUES ('pm'), ('mrt')) f(fleet) LEFT JOIN peaks p USING (fleet)
  UNION ALL SELECT f.fleet || '_mobile_bandwidth', coalesce(p.mbw, 0) / 1073741824.0 FROM (VALUES ('pm'), ('mrt')) f(fleet) LEFT JOIN peaks p USING (fleet)
  UNION ALL SELECT f.fleet || '_mobile_users', CAST(coalesce(p.musers, 0) AS DOUBLE) FROM (VALUES ('pm'), ('mrt')) f(fleet) LEFT JOIN peaks p USING (fleet)
  UNION ALL SELECT 'vod_tracker_users', CAST(coalesce((SELECT users FROM trk_peak), 0) AS DOUBLE)
)
SELECT metric, value FROM metrics
