-- Servers with at least 1% of all on-demand samples (exact counts).
SELECT server_id, count(*) AS samples, count(*) / (SELECT count(*) FROM vod_server_stat) AS share
FROM vod_server_stat GROUP BY server_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM vod_server_stat)
