-- Items with normalised bandwidth 0 and streamStatus the number 1, without a tag filter.
WITH items AS (
  SELECT * FROM (
    WITH docs AS (
      SELECT listing_id, body FROM source_listings
      WHERE CASE WHEN json_valid(body)
    THEN json_type(body) = 'OBJECT' AND coalesce(json_type(json_extract(body, '$.result')) = 'ARRAY', false)
    ELSE false END
    )
    SELECT listing_id, unnest(json_extract(body, '$.result[*]')) AS it,
      generate_subscripts(json_extract(body, '$.result[*]'), 1) - 1 AS item
    FROM docs
  )
),
typed AS (
  SELECT listing_id, item, it,
    json_extract(it, '$.bw') AS bw, json_type(json_extract(it, '$.bw')) AS bt,
    json_extract(it, '$.bw.parsedValue') AS pv, json_type(json_extract(it, '$.bw.parsedValue')) AS pt,
    json_type(json_extract(it, '$.streamStatus')) AS st
  FROM items
),
normal AS (
  SELECT *,
    CASE
      WHEN bw IS NULL OR bt = 'NULL' THEN 0.0
      WHEN bt = 'OBJECT' THEN CASE
        WHEN pv IS NULL THEN 0.0 WHEN pt = 'NULL' THEN NULL
        WHEN pt = 'BOOLEAN' THEN CASE WHEN json_extract_string(pv, '$') = 'true' THEN 1.0 ELSE 0.0 END
        WHEN pt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(pv, '$') AS DOUBLE)
        ELSE 0.0 END
      WHEN bt = 'BOOLEAN' THEN CASE WHEN json_extract_string(bw, '$') = 'true' THEN 1.0 ELSE 0.0 END
      WHEN bt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(bw, '$') AS DOUBLE)
      ELSE 0.0 END AS nbw,
    CASE WHEN st IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(it, '$.streamStatus') AS DOUBLE) END AS status
  FROM typed
)
SELECT listing_id, CAST(item AS INTEGER) AS item,
  coalesce(json_extract_string(it, '$.remark'), '') AS remark,
  coalesce(json_extract_string(it, '$.sourceName'), '') AS source_name,
  coalesce(CAST(json_extract(it, '$.urls') AS VARCHAR[]), []) AS urls,
  nbw AS bw,
  coalesce(json_extract_string(it, '$.extraTag'), '') AS extra_tag,
  CAST(status AS BIGINT) AS stream_status
FROM normal WHERE nbw = 0 AND status = 1
