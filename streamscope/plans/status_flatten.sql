-- Every readable stream-status element as one row of four tags and sixteen typed fields.
WITH docs AS (
  SELECT snapshot_id, polled_at, body FROM status_snapshots
  WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(json_extract(body, '$.data')) = 'ARRAY', false) ELSE false END
),
els AS (
  SELECT snapshot_id, polled_at, unnest(json_extract(body, '$.data[*]')) AS el,
    generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS element
  FROM docs
),
ok AS (
  SELECT *, json_extract(el, '$.streamStatus.masterStreamStatus') AS m,
    json_extract(el, '$.streamStatus.transcodeStreamStatus') AS f
  FROM els
  WHERE json_type(el) = 'OBJECT'
    AND coalesce(json_type(json_extract(el, '$.streamStatus.masterStreamStatus.parameters')), '') <> 'NULL'
    AND coalesce(json_type(json_extract(el, '$.streamStatus.masterStreamStatus.parameters.brt_client')), '') <> 'NULL'
    AND coalesce(json_type(json_extract(el, '$.streamStatus.transcodeStreamStatus.parameters')), '') <> 'NULL'
),
typed AS (
  SELECT snapshot_id, element, polled_at,
    json_extract_string(el, '$.streamResponse.streamId') AS sid,
    json_extract_string(el, '$.streamResponse.source') AS src,
    json_extract_string(el, '$.streamResponse.masterServer.serverId') AS msid,
    json_extract_string(el, '$.streamResponse.forwardServer.serverId') AS fsid,
    json_extract_string(m, '$.videoStreams[0].codec') AS vcodec,
    json_extract_string(m, '$.audioStreams[0].codec') AS acodec,
    json_extract_string(m, '$.code') AS code,
    json_extract_string(f, '$.parameters.last_heartbeat_us_time') AS hb,
    TRY_CAST(json_extract_string(m, '$.status') AS DOUBLE) AS mstatus,
    TRY_CAST(json_extract_string(f, '$.status') AS DOUBLE) AS fstatus,
    TRY_CAST(json_extract_string(m, '$.bw') AS DOUBLE) AS mbw,
    TRY_CAST(json_extract_string(f, '$.bw') AS DOUBLE) AS fbw,
    TRY_CAST(json_extract_string(m, '$.parameters.brt_client.avg_packet_rtt') AS DECIMAL(38, 6)) AS rtt,
    TRY_CAST(json_extract_string(m, '$.parameters.brt_client.brtmicro_client.drop_block_cnt') AS DOUBLE) AS drops,
    TRY_CAST(json_extract_string(m, '$.parameters.brt_client.brtmicro_client.recv_block_cnt') AS DOUBLE) AS recvs,
    TRY_CAST(json_extract_string(m, '$.videoStreams[0].width') AS DOUBLE) AS vw,
    TRY_CAST(json_extract_string(m, '$.videoStreams[0].height') AS DOUBLE) AS vh,
    TRY_CAST(json_extract_string(m, '$.videoStreams[0].bitRate') AS DOUBLE) AS vbr,
    TRY_CAST(json_extract_string(m, '$.audioStreams[0].channel') AS DOUBLE) AS ach,
    TRY_CAST(json_extract_string(m, '$.audioStreams[0].sample_rate') AS DOUBLE) AS asr
  FROM ok
)
SELECT snapshot_id, CAST(element AS INTEGER) AS element,
  make_timestamp((epoch_us(polled_at) // 60000000) * 60000000) AS time,
  CASE WHEN regexp_matches(coalesce(sid, ''), '\S') THEN sid ELSE 'null' END AS stream_id,
  CASE WHEN regexp_matches(coalesce(src, ''), '\S') THEN src ELSE 'null' END AS source,
  CASE WHEN regexp_matches(coalesce(msid, ''), '\S') THEN msid ELSE 'null' END AS master_server_id,
  CASE WHEN regexp_matches(coalesce(fsid, ''), '\S') THEN fsid ELSE 'null' END AS forward_server_id,
  CASE WHEN trim(vcodec) <> '' THEN vcodec END AS video_codec,
  CASE WHEN trim(acodec) <> '' THEN acodec END AS audio_codec,
  code AS master_status_code,
  replace(hb, ' ', 'T') || 'Z' AS forward_heartbeat_time,
  coalesce(mstatus = 0, false) AS master_status,
  coalesce(fstatus = 0, false) AS fwd_status,
  mbw AS master_bandwidth, fbw AS fwd_bandwidth,
  CAST(round(rtt * CAST(0.001 AS DECIMAL(4, 3)), 2) AS DOUBLE) AS avg_rtt,
  drops AS drop_block_count, recvs AS recv_block_count,
  vw AS video_width, vh AS video_height, vbr AS video_bitrate, ach AS audio_channel, asr AS audio_sample_rate
FROM typed
