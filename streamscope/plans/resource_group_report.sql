-- Per resource group at 2024-06-03 02:00:30 UTC: third-highest 30-minute minute totals of
-- edge bandwidth (Gbps) and users from relay servers, and of tracker users (0 on any gap).
WITH members AS (
  SELECT DISTINCT group_name, role, trim(server_id) AS member_id
  FROM group_members
  WHERE role IN ('prt', 'trackers') AND server_id IS NOT NULL AND trim(server_id) <> ''
),
groups AS (SELECT DISTINCT group_name FROM group_members),
edge AS (
  SELECT * FROM prt_server_stat
  WHERE server_brand = 'all'
    AND time >= TIMESTAMPTZ '2024-06-03 01:30:30+00' AND time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
),
edge_first AS (
  SELECT server_id, epoch_us(time) // 60000000 AS m,
    first(send_bw_bps ORDER BY time, send_bw_bps DESC) FILTER (WHERE send_bw_bps IS NOT NULL) AS bw,
    first(online_count ORDER BY time, online_count DESC) FILTER (WHERE online_count IS NOT NULL) AS users
  FROM edge GROUP BY ALL
),
edge_map AS (
  SELECT DISTINCT s.server_id, m.group_name
  FROM (SELECT DISTINCT server_id FROM edge_first) s
  JOIN members m ON m.role = 'prt' AND contains(s.server_id, m.member_id)
),
edge_min AS (
  SELECT group_name, m, sum(bw) AS bw, sum(users) AS users
  FROM edge_first JOIN edge_map USING (server_id) GROUP BY ALL
),
edge_peak AS (
  SELECT group_name,
    coalesce(list_sort(list(bw) FILTER (WHERE bw IS NOT NULL), 'DESC')[3], 0) AS bw3,
    coalesce(list_sort(list(users) FILTER (WHERE users IS NOT NULL), 'DESC')[3], 0) AS users3
  FROM edge_min GROUP BY ALL
),
trk AS (
  SELECT * FROM live_tracker_stat
  WHERE time >= TIMESTAMPTZ '2024-06-03 01:30:30+00' AND time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
),
trk_first AS (
  SELECT server_id, epoch_us(time) // 60000000 AS m,
    first(online_count ORDER BY time, online_count DESC) FILTER (WHERE online_count IS NOT NULL) AS users
  FROM trk GROUP BY ALL
),
trk_map AS (
  SELECT DISTINCT s.server_id, m.group_name
  FROM (SELECT DISTINCT server_id FROM trk_first) s
  JOIN members m ON m.role = 'trackers' AND contains(s.server_id, m.member_id)
),
trk_min AS (
  SELECT group_name, m, sum(users) AS users
  FROM trk_first JOIN trk_map USING (server_id) GROUP BY ALL
),
trk_peak AS (
  SELECT group_name,
    CASE WHEN count(users) < 31 THEN 0
         ELSE coalesce(list_sort(list(users) FILTER (WHERE users IS NOT NULL), 'DESC')[3], 0) END AS users3
  FROM trk_min GROUP BY ALL
)
SELECT g.group_name,
  coalesce(e.bw3, 0) / 1073741824.0 AS edge_gbps,
  CAST(coalesce(e.users3, 0) AS BIGINT) AS edge_users,
  CAST(coalesce(t.users3, 0) AS BIGINT) AS tracker_users
FROM groups g
LEFT JOIN edge_peak e USING (group_name)
LEFT JOIN trk_peak t USING (group_name)
