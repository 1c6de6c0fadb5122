-- Samples, users and bandwidth per (server_brand, dev_type), nulls as their own values.
SELECT server_brand, dev_type, count(*) AS samples,
  CAST(coalesce(sum(online_user_count), 0) AS BIGINT) AS users, CAST(coalesce(sum(out_bw_bps), 0) AS BIGINT) AS bandwidth
FROM vod_server_stat GROUP BY ALL
