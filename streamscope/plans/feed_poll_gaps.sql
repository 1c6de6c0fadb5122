-- Per feed, runs of minutes from 00:00 to 02:59 UTC on 2024-06-03 with no landed snapshot.
WITH feeds AS (SELECT DISTINCT feed FROM status_snapshots),
covered AS (SELECT DISTINCT feed, epoch_us(polled_at) // 60000000 AS m FROM status_snapshots),
spine AS (SELECT f.feed, r.range AS m FROM feeds f CROSS JOIN range(28622880, 28623060) r),
gaps AS (
  SELECT s.feed, s.m, s.m - row_number() OVER (PARTITION BY s.feed ORDER BY s.m) AS grp
  FROM spine s LEFT JOIN covered c USING (feed, m) WHERE c.m IS NULL
)
SELECT feed, make_timestamp(min(m) * 60000000) AS gap_start, make_timestamp(max(m) * 60000000) AS gap_end,
  count(*) AS minutes
FROM gaps GROUP BY feed, grp
