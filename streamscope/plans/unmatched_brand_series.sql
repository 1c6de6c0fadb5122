-- Series of the brand totals that start with no resolved release id (null included).
WITH resolved AS (
  SELECT brand, arg_min(release_id, CASE WHEN business_unit = 'opt' THEN 0 ELSE 1 END) AS release_id
  FROM brands WHERE business_unit IN ('opt', 'spc') GROUP BY brand
)
SELECT server_brand, count(*) AS points, coalesce(sum(bandwidth_sum), 0.0) AS bandwidth_sum
FROM aggregated_bandwidth_users a
WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE starts_with(a.server_brand, r.release_id))
GROUP BY server_brand
