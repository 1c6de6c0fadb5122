-- Ordered member pairs of a role where the first id occurs inside the second.
WITH members AS (
  SELECT DISTINCT group_name, role, trim(server_id) AS member_id FROM group_members
  WHERE role IN ('prt', 'trackers') AND trim(server_id) <> ''
)
SELECT a.role, a.group_name, a.member_id, b.group_name AS other_group, b.member_id AS other_member_id,
  a.group_name = b.group_name AS same_group
FROM members a JOIN members b ON a.role = b.role AND a.member_id <> b.member_id AND contains(b.member_id, a.member_id)
