-- Per on-demand server and minute: the earliest non-null bandwidth and audience.
SELECT * FROM (
  SELECT fleet, server_id, make_timestamp((epoch_us(time) // 60000000) * 60000000) AS minute,
    first(out_bw_bps ORDER BY time, out_bw_bps DESC) FILTER (WHERE out_bw_bps IS NOT NULL) AS out_bw_bps,
    first(online_user_count ORDER BY time, online_user_count DESC) FILTER (WHERE online_user_count IS NOT NULL) AS online_user_count
  FROM vod_server_stat GROUP BY ALL
) WHERE out_bw_bps IS NOT NULL OR online_user_count IS NOT NULL
