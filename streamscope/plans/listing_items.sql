-- Every item of every readable listing as one typed row with the raw bandwidth kind.
WITH docs AS (
  SELECT listing_id, fetched_at, body FROM source_listings
  WHERE CASE WHEN json_valid(body)
    THEN json_type(body) = 'OBJECT' AND coalesce(json_type(json_extract(body, '$.result')) = 'ARRAY', false)
    ELSE false END
),
items AS (
  SELECT listing_id, fetched_at, unnest(json_extract(body, '$.result[*]')) AS it,
    generate_subscripts(json_extract(body, '$.result[*]'), 1) - 1 AS item
  FROM docs
),
kinds AS (
  SELECT *, json_extract(it, '$.bw') AS bw, json_extract(it, '$.bw.parsedValue') AS pv,
    CASE json_type(json_extract(it, '$.bw'))
      WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
      ELSE CASE WHEN json_extract(it, '$.bw') IS NULL THEN 'missing' ELSE 'number' END END AS bw_kind,
    json_type(json_extract(it, '$.bw.parsedValue')) AS pv_type,
    json_type(json_extract(it, '$.streamStatus')) AS st_type
  FROM items
)
SELECT listing_id, fetched_at, CAST(item AS INTEGER) AS item,
  json_extract_string(it, '$.remark') AS remark,
  json_extract_string(it, '$.sourceName') AS source_name,
  json_extract_string(it, '$.extraTag') AS extra_tag,
  CAST(json_extract(it, '$.urls') AS VARCHAR[]) AS urls,
  bw_kind,
  CASE
    WHEN bw_kind IN ('missing', 'null') THEN 0.0
    WHEN bw_kind = 'object' THEN CASE
      WHEN pv IS NULL THEN 0.0
      WHEN pv_type = 'NULL' THEN NULL
      WHEN pv_type = 'BOOLEAN' THEN CASE WHEN json_extract_string(pv, '$') = 'true' THEN 1.0 ELSE 0.0 END
      WHEN pv_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(pv, '$') AS DOUBLE)
      ELSE 0.0 END
    WHEN bw_kind = 'boolean' THEN CASE WHEN json_extract_string(bw, '$') = 'true' THEN 1.0 ELSE 0.0 END
    WHEN bw_kind = 'number' THEN CAST(json_extract_string(bw, '$') AS DOUBLE)
    ELSE 0.0 END AS bw,
  CASE WHEN st_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(CAST(json_extract_string(it, '$.streamStatus') AS DOUBLE) AS BIGINT) END AS stream_status
FROM kinds
