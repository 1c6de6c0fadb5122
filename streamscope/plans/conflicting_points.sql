-- Series keys and times whose rows disagree on the (bandwidth, users) pair.
SELECT fleet, server_id, env_id, server_brand, dev_type, time, count(*) AS rows,
  count(DISTINCT (out_bw_bps, online_user_count)) AS variants
FROM vod_server_stat GROUP BY ALL HAVING count(DISTINCT (out_bw_bps, online_user_count)) > 1
