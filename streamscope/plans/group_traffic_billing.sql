-- Per group: of 36 five-minute means of edge bandwidth the second highest (the top 5% is free),
-- the highest and the mean.
WITH members AS (
  SELECT DISTINCT group_name, role, trim(server_id) AS member_id FROM group_members
  WHERE role IN ('prt', 'trackers') AND trim(server_id) <> ''
),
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
intervals AS (
  SELECT g.group_name, x.i, coalesce(sum(e.bw), 0) / 5.0 AS bw
  FROM (SELECT DISTINCT group_name FROM group_members) g CROSS JOIN (SELECT range AS i FROM range(5724576, 5724612)) x
  LEFT JOIN edge e ON e.group_name = g.group_name AND e.m // 5 = x.i GROUP BY ALL
)
SELECT group_name, list_sort(list(bw), 'DESC')[2] / 1073741824.0 AS billable_gbps, max(bw) / 1073741824.0 AS peak_gbps,
  avg(bw) / 1073741824.0 AS mean_gbps
FROM intervals GROUP BY ALL
