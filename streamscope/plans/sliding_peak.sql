-- Per fleet and two-minute tick from 00:10 to 03:00 UTC: third-highest fleet minute totals
-- among the minutes in [tick - 10 min, tick).
WITH firsts AS (
  SELECT fleet, server_id, epoch_us(time) // 60000000 AS m,
    first(out_bw_bps ORDER BY time, out_bw_bps DESC) FILTER (WHERE out_bw_bps IS NOT NULL) AS bw,
    first(online_user_count ORDER BY time, online_user_count DESC) FILTER (WHERE online_user_count IS NOT NULL) AS users
  FROM vod_server_stat WHERE env_id = 'PROD' AND server_brand = 'all' GROUP BY ALL
),
totals AS (
  SELECT fleet, m, sum(bw) / 1073741824.0 AS bw, CAST(coalesce(sum(users), 0) AS BIGINT) AS users
  FROM firsts WHERE bw IS NOT NULL OR users IS NOT NULL GROUP BY ALL
),
ticks AS (SELECT range AS t FROM range(28622890, 28623061, 2)),
fleets AS (SELECT DISTINCT fleet FROM totals)
SELECT f.fleet, make_timestamp(k.t * 60000000) AS tick, count(x.m) AS minutes,
  coalesce(list_sort(list(x.bw) FILTER (WHERE x.bw IS NOT NULL), 'DESC')[3], 0.0) AS bandwidth_gbps_peak,
  CAST(coalesce(list_sort(list(x.users) FILTER (WHERE x.users IS NOT NULL), 'DESC')[3], 0) AS BIGINT) AS users_peak
FROM fleets f CROSS JOIN ticks k
LEFT JOIN totals x ON x.fleet = f.fleet AND x.m >= k.t - 10 AND x.m < k.t
GROUP BY ALL
