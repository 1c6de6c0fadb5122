-- Members no server of their role matched in the half hour up to 2024-06-03 02:00:30 UTC.
WITH members AS (
  SELECT DISTINCT group_name, role, trim(server_id) AS member_id FROM group_members
  WHERE role IN ('prt', 'trackers') AND trim(server_id) <> ''
),
rows AS (
  SELECT 'prt' AS role, server_id, time FROM prt_server_stat WHERE time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
  UNION ALL
  SELECT 'trackers', server_id, time FROM live_tracker_stat WHERE time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
),
per_server AS (
  SELECT role, server_id, max(time) AS last_time,
    count(*) FILTER (WHERE time >= TIMESTAMPTZ '2024-06-03 01:30:30+00') AS recent
  FROM rows GROUP BY ALL
),
hits AS (
  SELECT m.group_name, m.role, m.member_id, max(p.last_time) AS last_seen, sum(p.recent) AS recent
  FROM members m JOIN per_server p ON p.role = m.role AND contains(p.server_id, m.member_id) GROUP BY ALL
)
SELECT m.group_name, m.role, m.member_id, h.last_seen
FROM members m LEFT JOIN hits h USING (group_name, role, member_id)
WHERE coalesce(h.recent, 0) = 0
