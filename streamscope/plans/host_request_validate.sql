-- Bulk 'ip,hostname' lines: exactly two parts are valid (trimmed), others carry an error.
WITH reqs AS (SELECT DISTINCT * FROM change_requests WHERE form = 'hostname'),
parsed AS (SELECT seq, scope AS monitor, coalesce(value, '') AS line, string_split(coalesce(value, ''), ',') AS parts FROM reqs)
SELECT seq, monitor,
  CASE WHEN len(parts) = 2 THEN trim(parts[1]) END AS ip,
  CASE WHEN len(parts) = 2 THEN trim(parts[2]) END AS hostname,
  CASE WHEN len(parts) = 2 THEN 'valid' ELSE 'invalid' END AS status,
  CASE WHEN len(parts) <> 2 THEN 'Invalid format in line ''' || line || '''. Expected ''IP,hostname''.' END AS error
FROM parsed
