-- Per on-demand server, runs of minutes from 00:00 to 02:59 UTC without any sample.
WITH present AS (
  SELECT DISTINCT fleet, server_id, epoch_us(time) // 60000000 AS m FROM vod_server_stat
  WHERE time >= TIMESTAMPTZ '2024-06-03 00:00:00+00' AND time < TIMESTAMPTZ '2024-06-03 03:00:00+00'
),
marked AS (
  SELECT *, lag(m) OVER (PARTITION BY fleet, server_id ORDER BY m) AS prev,
    lead(m) OVER (PARTITION BY fleet, server_id ORDER BY m) AS nxt
  FROM present
),
runs AS (
  SELECT fleet, server_id, coalesce(prev + 1, 28622880) AS s, m - 1 AS e FROM marked
  WHERE (prev IS NULL AND m > 28622880) OR m - prev > 1
  UNION ALL
  SELECT fleet, server_id, m + 1, 28623059 FROM marked WHERE nxt IS NULL AND m + 1 < 28623060
)
SELECT fleet, server_id, make_timestamp(s * 60000000) AS silent_from, make_timestamp(e * 60000000) AS silent_to,
  e - s + 1 AS minutes
FROM runs
