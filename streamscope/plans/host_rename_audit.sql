-- Every rename line with its outcome, the name it replaced and whether it is the host's last.
WITH reqs AS (SELECT DISTINCT * FROM change_requests WHERE form = 'hostname'),
parsed AS (SELECT seq, submitted_by, scope AS monitor, string_split(coalesce(value, ''), ',') AS parts FROM reqs),
lines AS (
  SELECT seq, submitted_by, monitor, len(parts) = 2 AS ok, CASE WHEN ok THEN trim(parts[1]) END AS ip,
    CASE WHEN ok THEN trim(parts[2]) END AS hostname
  FROM parsed
),
found AS (
  SELECT l.*, h.hostid, h.host
  FROM lines l LEFT JOIN (SELECT monitor, ip, min(hostid) AS hostid, arg_min(host, hostid) AS host FROM hosts GROUP BY ALL) h
    USING (monitor, ip)
)
SELECT seq, submitted_by, monitor, ip, hostname,
  CASE WHEN NOT ok THEN 'invalid' WHEN hostid IS NULL THEN 'missing' ELSE 'renamed' END AS outcome, hostid,
  CASE WHEN hostid IS NOT NULL THEN coalesce(lag(hostname) OVER w, host) END AS previous_host,
  hostid IS NOT NULL AND lead(seq) OVER w IS NULL AS in_force
FROM found WINDOW w AS (PARTITION BY monitor, hostid ORDER BY seq)
