-- Dense per-group minute series of edge bandwidth, edge users and tracker users.
WITH members AS (
  SELECT DISTINCT group_name, role, trim(server_id) AS member_id FROM group_members
  WHERE role IN ('prt', 'trackers') AND trim(server_id) <> ''
),
groups AS (SELECT DISTINCT group_name FROM group_members),
minutes AS (SELECT range AS m FROM range(28622880, 28623060)),
edge_first AS (
  SELECT server_id, epoch_us(time) // 60000000 AS m,
    first(send_bw_bps ORDER BY time, send_bw_bps DESC) FILTER (WHERE send_bw_bps IS NOT NULL) AS bw,
    first(online_count ORDER BY time, online_count DESC) FILTER (WHERE online_count IS NOT NULL) AS users
  FROM prt_server_stat WHERE server_brand = 'all' GROUP BY ALL
),
edge AS (
  SELECT m.group_name, f.m, sum(f.bw) AS bw, sum(f.users) AS users
  FROM edge_first f JOIN (SELECT DISTINCT s.server_id, mm.group_name FROM (SELECT DISTINCT server_id FROM edge_first) s
    JOIN members mm ON mm.role = 'prt' AND contains(s.server_id, mm.member_id)) m USING (server_id) GROUP BY ALL
),
trk_first AS (
  SELECT server_id, epoch_us(time) // 60000000 AS m,
    first(online_count ORDER BY time, online_count DESC) FILTER (WHERE online_count IS NOT NULL) AS users
  FROM live_tracker_stat GROUP BY ALL
),
trk AS (
  SELECT m.group_name, f.m, sum(f.users) AS users
  FROM trk_first f JOIN (SELECT DISTINCT s.server_id, mm.group_name FROM (SELECT DISTINCT server_id FROM trk_first) s
    JOIN members mm ON mm.role = 'trackers' AND contains(s.server_id, mm.member_id)) m USING (server_id) GROUP BY ALL
)
SELECT g.group_name, make_timestamp(x.m * 60000000) AS minute, CAST(e.bw AS BIGINT) AS edge_bandwidth,
  CAST(e.users AS BIGINT) AS edge_users, CAST(t.users AS BIGINT) AS tracker_users
FROM groups g CROSS JOIN minutes x
LEFT JOIN edge e ON e.group_name = g.group_name AND e.m = x.m
LEFT JOIN trk t ON t.group_name = g.group_name AND t.m = x.m
