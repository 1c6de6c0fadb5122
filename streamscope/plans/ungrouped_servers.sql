-- Relay and tracker servers that contain no member id of their role.
WITH members AS (
  SELECT DISTINCT role, trim(server_id) AS member_id FROM group_members
  WHERE role IN ('prt', 'trackers') AND trim(server_id) <> ''
),
servers AS (
  SELECT 'prt' AS role, server_id, count(*) AS samples, min(time) AS first_seen, max(time) AS last_seen
  FROM prt_server_stat GROUP BY server_id
  UNION ALL
  SELECT 'trackers', server_id, count(*), min(time), max(time) FROM live_tracker_stat GROUP BY server_id
)
SELECT s.* FROM servers s
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.role = s.role AND contains(s.server_id, m.member_id))
