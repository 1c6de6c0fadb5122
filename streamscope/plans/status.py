"""Stream-status snapshots: flattening into per-minute stream points, quarantine of
unreadable parts, run counts, the points-table upsert and the fleet health views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.functions.columns import (
    explicit_null, is_blank, is_nonempty_object, is_object, json_kind, minute_of, tag_value,
    variant_double, variant_path, variant_string,
)
from streamscope.sources.status import elements_outer, parsed_bodies, snapshot_elements
from streamscope.sources.tables import Tables

RAW_CHARS = 500

TAGS = ["stream_id", "source", "master_server_id", "forward_server_id"]
STRING_FIELDS = ["video_codec", "audio_codec", "master_status_code", "forward_heartbeat_time"]
BOOL_FIELDS = ["master_status", "fwd_status"]
DOUBLE_FIELDS = [
    "master_bandwidth", "fwd_bandwidth", "avg_rtt", "drop_block_count", "recv_block_count",
    "video_width", "video_height", "video_bitrate", "audio_channel", "audio_sample_rate",
]
FIELDS = STRING_FIELDS + BOOL_FIELDS + DOUBLE_FIELDS
POINT_KEY = ["time"] + TAGS

M = "$.streamStatus.masterStreamStatus"
# Keys every well-formed element carries; their presence proves an element is an object.
ELEMENT_KEYS = ("streamResponse", "streamStatus")
TR = "$.streamStatus.transcodeStreamStatus"


def _rejection(el: Column) -> Column:
    params_null = (
        explicit_null(variant_path(el, f"{M}.parameters"))
        | explicit_null(variant_path(el, f"{M}.parameters.brt_client"))
        | explicit_null(variant_path(el, f"{TR}.parameters"))
    )
    return (
        F.when(F.is_variant_null(el), F.lit("null_element"))
        .when(~is_object(el, ELEMENT_KEYS), F.lit("not_object"))
        .when(params_null, F.lit("null_parameters"))
    )


def _blank_to_null(col: Column) -> Column:
    return F.when(~is_blank(col), col)


def _status_true(el: Column, base: str) -> Column:
    """True only for the number 0; a status in quotes or a boolean is none."""
    status = variant_path(el, f"{base}.status")
    return F.coalesce((variant_double(status) == 0) & (json_kind(status) == "number"), F.lit(False))


def flatten_elements(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable elements (objects not rejected) to 4 tags and 16 typed fields; ``keep``
    names extra element columns to carry along."""
    el = F.col("el")
    ok = elements.where(_rejection(el).isNull())
    heartbeat = variant_string(el, f"{TR}.parameters.last_heartbeat_us_time")
    rtt = variant_double(el, f"{M}.parameters.brt_client.avg_packet_rtt")
    micro = f"{M}.parameters.brt_client.brtmicro_client"
    return ok.select(
        *keep,
        "snapshot_id",
        "element",
        minute_of(F.col("polled_at")).alias("time"),
        tag_value(variant_string(el, "$.streamResponse.streamId")).alias("stream_id"),
        tag_value(variant_string(el, "$.streamResponse.source")).alias("source"),
        tag_value(variant_string(el, "$.streamResponse.masterServer.serverId")).alias("master_server_id"),
        tag_value(variant_string(el, "$.streamResponse.forwardServer.serverId")).alias("forward_server_id"),
        _blank_to_null(variant_string(el, f"{M}.videoStreams[0].codec")).alias("video_codec"),
        _blank_to_null(variant_string(el, f"{M}.audioStreams[0].codec")).alias("audio_codec"),
        variant_string(el, f"{M}.code").alias("master_status_code"),
        F.concat(F.replace(heartbeat, F.lit(" "), F.lit("T")), F.lit("Z")).alias("forward_heartbeat_time"),
        _status_true(el, M).alias("master_status"),
        _status_true(el, TR).alias("fwd_status"),
        variant_double(el, f"{M}.bw").alias("master_bandwidth"),
        variant_double(el, f"{TR}.bw").alias("fwd_bandwidth"),
        F.round(rtt / 1000.0, 2).alias("avg_rtt"),
        variant_double(el, f"{micro}.drop_block_cnt").alias("drop_block_count"),
        variant_double(el, f"{micro}.recv_block_cnt").alias("recv_block_count"),
        variant_double(el, f"{M}.videoStreams[0].width").alias("video_width"),
        variant_double(el, f"{M}.videoStreams[0].height").alias("video_height"),
        variant_double(el, f"{M}.videoStreams[0].bitRate").alias("video_bitrate"),
        variant_double(el, f"{M}.audioStreams[0].channel").alias("audio_channel"),
        variant_double(el, f"{M}.audioStreams[0].sample_rate").alias("audio_sample_rate"),
    )


def status_flatten_of(snapshots: DataFrame) -> DataFrame:
    return flatten_elements(snapshot_elements(snapshots))


def status_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Every readable stream-status element as one typed row."""
    return status_flatten_of(Tables(spark, base).status_snapshots)


def status_quarantine_of(snapshots: DataFrame) -> DataFrame:
    """Rejected bodies (reason 'bad_body', element null) and rejected elements."""
    return quarantine_of_parsed(parsed_bodies(snapshots))


def quarantine_of_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    rows = elements_outer(parsed)
    element_reason = F.when(F.col("element").isNotNull(), _rejection(F.col("el")))
    reason = F.when(F.col("bad_body"), F.lit("bad_body")).otherwise(element_reason)
    raw = F.when(F.col("bad_body"), F.substring("body", 1, RAW_CHARS)).otherwise(
        F.substring(F.to_json(F.col("el")), 1, RAW_CHARS))
    return rows.select(*keep, "snapshot_id", "element", reason.alias("reason"), raw.alias("raw")).where(
        F.col("reason").isNotNull())


def status_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot body or element that cannot become a point, with its reason."""
    return status_quarantine_of(Tables(spark, base).status_snapshots)


def status_flatten_presence_of(snapshots: DataFrame) -> DataFrame:
    """Older flattening: presence flags of the three status objects, master bandwidth,
    stream, source and signal type tags, and both server ids."""
    el = F.col("el")
    elements = snapshot_elements(snapshots)
    master = variant_path(el, "$.streamStatus.masterStreamStatus")
    usable = elements.where(
        is_object(variant_path(el, "$.streamResponse"), ("streamId", "source", "masterServer"))
        & is_object(variant_path(el, "$.streamStatus"), ("masterStreamStatus", "transcodeStreamStatus"))
    )
    bw = variant_path(el, f"{M}.bw")
    bw_kind = json_kind(bw)
    bandwidth = (
        F.when(~is_nonempty_object(master), F.lit(0.0))
        .when(bw_kind == "missing", F.lit(0.0))
        .when(bw_kind == "number", F.try_variant_get(bw, "$", "double"))
    )
    return usable.select(
        "snapshot_id", "element", minute_of(F.col("polled_at")).alias("time"),
        tag_value(variant_string(el, "$.streamResponse.streamId")).alias("stream_id"),
        tag_value(variant_string(el, "$.streamResponse.source")).alias("source"),
        tag_value(variant_string(el, "$.streamResponse.signalType")).alias("signal_type"),
        is_nonempty_object(master).alias("master_present"),
        is_nonempty_object(variant_path(el, "$.streamStatus.transcodeStreamStatus")).alias("transcode_present"),
        is_nonempty_object(variant_path(el, "$.streamStatus.channelReceiverStreamStatus")).alias("receiver_present"),
        bandwidth.alias("bandwidth"),
        tag_value(variant_string(el, "$.streamResponse.masterServer.serverId")).alias("master_server_id"),
        tag_value(variant_string(el, "$.streamResponse.forwardServer.serverId")).alias("forward_server_id"),
    )


def status_flatten_presence(spark: SparkSession, base: str) -> DataFrame:
    """Older status shape: presence flags, master bandwidth and server ids per element."""
    return status_flatten_presence_of(Tables(spark, base).status_snapshots)


def ingest_run_counts_of(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: elements processed, points written and items rejected."""
    return run_counts_of_parsed(parsed_bodies(snapshots))


def run_counts_of_parsed(parsed: DataFrame) -> DataFrame:
    rows = elements_outer(parsed)
    present = F.col("element").isNotNull()
    rejected = present & _rejection(F.col("el")).isNotNull()
    return rows.groupBy("snapshot_id", "feed", "polled_at").agg(
        F.count("element").alias("processed"),
        F.count_if(present & ~rejected).alias("written"),
        (F.count_if(rejected) + F.count_if(F.col("bad_body"))).alias("rejected"),
    )


def ingest_run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: elements processed, points written and items rejected."""
    return ingest_run_counts_of(Tables(spark, base).status_snapshots)
