-- Ordered brand pairs whose release ids are equal or where the first prefixes the second.
WITH resolved AS (
  SELECT brand, arg_min(release_id, CASE WHEN business_unit = 'opt' THEN 0 ELSE 1 END) AS release_id
  FROM brands WHERE business_unit IN ('opt', 'spc') GROUP BY brand
)
SELECT a.brand, a.release_id, b.brand AS other_brand, b.release_id AS other_release_id,
  CASE WHEN a.release_id = b.release_id THEN 'shared' ELSE 'prefix' END AS kind
FROM resolved a JOIN resolved b ON a.brand <> b.brand AND starts_with(b.release_id, a.release_id)
