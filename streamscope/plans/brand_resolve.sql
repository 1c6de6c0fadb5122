-- Brand names of brand edit requests resolved to unit and release id ('opt' first).
WITH resolved AS (
  SELECT brand, arg_min(business_unit, CASE WHEN business_unit = 'opt' THEN 0 ELSE 1 END) AS business_unit,
    arg_min(release_id, CASE WHEN business_unit = 'opt' THEN 0 ELSE 1 END) AS release_id
  FROM brands WHERE business_unit IN ('opt', 'spc') GROUP BY brand
)
SELECT n.name, r.business_unit, r.release_id, CASE WHEN r.brand IS NULL THEN 'unknown' ELSE 'found' END AS status
FROM (SELECT DISTINCT name FROM change_requests WHERE form = 'brand' AND name IS NOT NULL) n
LEFT JOIN resolved r ON r.brand = n.name
