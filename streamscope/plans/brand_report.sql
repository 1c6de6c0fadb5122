-- Per brand at 2024-06-03 02:00:30 UTC: latest of the three largest recent bandwidth points
-- over series starting with the release id, and the same for users on the exact id.
WITH resolved AS (
  SELECT brand, arg_min(business_unit, CASE WHEN business_unit = 'opt' THEN 0 ELSE 1 END) AS business_unit,
    arg_min(release_id, CASE WHEN business_unit = 'opt' THEN 0 ELSE 1 END) AS release_id
  FROM brands WHERE business_unit IN ('opt', 'spc') GROUP BY brand
),
cands AS (
  SELECT DISTINCT * FROM aggregated_bandwidth_users
  WHERE time >= TIMESTAMPTZ '2024-06-03 01:50:30+00' AND time <= TIMESTAMPTZ '2024-06-03 02:00:30+00'
),
bw_ranked AS (
  SELECT r.brand, c.time, c.bandwidth_sum AS v,
    row_number() OVER (PARTITION BY r.brand ORDER BY c.bandwidth_sum DESC, c.time) AS rn
  FROM resolved r JOIN cands c ON starts_with(c.server_brand, r.release_id) WHERE c.bandwidth_sum IS NOT NULL
),
u_ranked AS (
  SELECT r.brand, c.time, c.users_sum AS v,
    row_number() OVER (PARTITION BY r.brand ORDER BY c.users_sum DESC, c.time) AS rn
  FROM resolved r JOIN cands c ON c.server_brand = r.release_id WHERE c.users_sum IS NOT NULL
),
bw AS (SELECT brand, arg_max(v, (time, v)) AS v FROM bw_ranked WHERE rn <= 3 GROUP BY brand),
u AS (SELECT brand, arg_max(v, (time, v)) AS v FROM u_ranked WHERE rn <= 3 GROUP BY brand)
SELECT r.brand, r.business_unit, r.release_id,
  CAST(trunc(coalesce(bw.v, 0)) AS BIGINT) / 1073741824.0 AS bandwidth_gbps,
  CAST(trunc(coalesce(u.v, 0)) AS BIGINT) AS users
FROM resolved r LEFT JOIN bw USING (brand) LEFT JOIN u USING (brand)
