-- Valid 'ip,hostname' rename requests and the smallest hostid holding that ip on the monitor.
WITH reqs AS (
  SELECT DISTINCT * FROM change_requests WHERE form = 'hostname'
),
parsed AS (
  SELECT seq, scope AS monitor, string_split(coalesce(value, ''), ',') AS parts FROM reqs
),
valid AS (
  SELECT seq, monitor, trim(parts[1]) AS ip FROM parsed WHERE len(parts) = 2
)
SELECT v.seq, v.monitor, v.ip, h.hostid, h.hostid IS NOT NULL AS found
FROM valid v LEFT JOIN (SELECT monitor, ip, min(hostid) AS hostid FROM hosts GROUP BY ALL) h USING (monitor, ip)
