-- Brand series values and the brands whose resolved release id they start with.
WITH resolved AS (
  SELECT brand, arg_min(release_id, CASE WHEN business_unit = 'opt' THEN 0 ELSE 1 END) AS release_id
  FROM brands WHERE business_unit IN ('opt', 'spc') GROUP BY brand
)
SELECT s.server_brand, r.brand, r.release_id, CASE WHEN s.server_brand = r.release_id THEN 'exact' ELSE 'prefix' END AS match
FROM (SELECT DISTINCT server_brand FROM aggregated_bandwidth_users WHERE server_brand IS NOT NULL) s
JOIN resolved r ON starts_with(s.server_brand, r.release_id)
