-- Agent and collector settings that differ from the inventory; the last line of a setting counts.
WITH texts AS (SELECT DISTINCT monitor, hostid, host, agent_conf, collector_conf FROM hosts),
checks AS (
  SELECT monitor, hostid, 'agent' AS file, s AS setting, agent_conf AS conf, '^' || s || '=(.*)$' AS pattern,
    CASE s WHEN 'Hostname' THEN host ELSE monitor || '.example.invalid' END AS expected
  FROM texts CROSS JOIN (SELECT unnest(['Hostname', 'Server', 'ServerActive']) AS s)
  UNION ALL
  SELECT monitor, hostid, 'collector', 'hostname', collector_conf, '^\s*hostname = (.*)$', host FROM texts
),
read AS (
  SELECT *, list_filter(regexp_split_to_array(conf, '\r?\n'), lambda x: regexp_matches(x, pattern))[-1] AS line FROM checks
  WHERE conf IS NOT NULL
),
given AS (SELECT *, CASE WHEN line IS NOT NULL THEN regexp_extract(line, pattern, 1) END AS v FROM read)
SELECT monitor, hostid, file, setting, expected,
  CASE WHEN file = 'collector' THEN regexp_replace(v, '^"(.*)"$', '\1') ELSE v END AS found
FROM given WHERE found IS DISTINCT FROM expected
