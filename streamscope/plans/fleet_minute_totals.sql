-- Per fleet and minute: sums of each production shared-brand server's first sample.
WITH firsts AS (
  SELECT fleet, server_id, epoch_us(time) // 60000000 AS m,
    first(out_bw_bps ORDER BY time, out_bw_bps DESC) FILTER (WHERE out_bw_bps IS NOT NULL) AS bw,
    first(online_user_count ORDER BY time, online_user_count DESC) FILTER (WHERE online_user_count IS NOT NULL) AS users
  FROM vod_server_stat WHERE env_id = 'PROD' AND server_brand = 'all' GROUP BY ALL
)
SELECT fleet, make_timestamp(m * 60000000) AS minute, count(bw) AS servers,
  sum(bw) / 1073741824.0 AS bandwidth_gbps, CAST(coalesce(sum(users), 0) AS BIGINT) AS users
FROM firsts WHERE bw IS NOT NULL OR users IS NOT NULL GROUP BY ALL
