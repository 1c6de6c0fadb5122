-- Which groups each relay or tracker server belongs to by unanchored member-id match.
WITH members AS (
  SELECT DISTINCT group_name, role, trim(server_id) AS member_id FROM group_members
  WHERE role IN ('prt', 'trackers') AND trim(server_id) <> ''
),
servers AS (
  SELECT DISTINCT server_id, 'prt' AS role FROM prt_server_stat
  UNION SELECT DISTINCT server_id, 'trackers' FROM live_tracker_stat
)
SELECT s.server_id, m.group_name, s.role, count(DISTINCT m.member_id) AS matched_members
FROM servers s JOIN members m ON m.role = s.role AND contains(s.server_id, m.member_id) GROUP BY ALL
