"""Views over the ingested stream points: minute health per feed, outage runs, drop rates,
codec mix, duplicate and missing polls, relay clusters and the line-protocol export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.defaults import WINDOW_END, WINDOW_START
from streamscope.functions.columns import MINUTE_US, minute_of
from streamscope.operators.components import connected_components
from streamscope.operators.runs import islands
from streamscope.operators.timeseries import bucket_explode
from streamscope.plans.ingest import PUBLIC_POINT_COLUMNS, batch_points
from streamscope.plans.status import FIELDS, POINT_KEY, TAGS, status_flatten_of
from streamscope.session import delivered, materialize
from streamscope.sources.tables import Tables

OUTAGE_SILENCE_MINUTES = 5


def _points(t: Tables) -> DataFrame:
    return batch_points(t.status_snapshots).select(*PUBLIC_POINT_COLUMNS)


def stream_health_minutely(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and minute: streams up, down, or enabled without traffic."""
    t = Tables(spark, base)
    snaps = t.status_snapshots
    flat = status_flatten_of(snaps)
    feeds = flat.join(snaps.select("snapshot_id", "feed"), "snapshot_id").select(*POINT_KEY, "feed").distinct()
    points = _points(t).join(feeds, POINT_KEY)
    sid = F.when(F.col("stream_id") != "null", F.col("stream_id"))
    return points.groupBy("feed", "time").agg(
        F.countDistinct(sid).alias("streams"),
        F.countDistinct(F.when(F.col("master_status"), sid)).alias("master_up"),
        F.countDistinct(F.when(~F.col("master_status"), sid)).alias("master_down"),
        F.countDistinct(F.when(F.col("fwd_status"), sid)).alias("fwd_up"),
        F.countDistinct(F.when(~F.col("fwd_status"), sid)).alias("fwd_down"),
        F.countDistinct(F.when(F.col("master_status") & (F.coalesce(F.col("master_bandwidth"), F.lit(0.0)) == 0), sid))
        .alias("no_traffic"),
    )


def outage_intervals(points: DataFrame) -> DataFrame:
    """Outages of the streams in ``points``: ``stream_id``, ``start_minute``, ``end_minute``, ``minutes``."""
    per_minute = points.where(F.col("stream_id") != "null").groupBy("stream_id", "time").agg(
        F.coalesce(F.bool_or("master_status"), F.lit(False)).alias("up"))
    w = Window.partitionBy("stream_id").orderBy("time")
    prev_time = F.lag("time").over(w)
    prev_up = F.lag("up").over(w)
    silence = (F.unix_micros(F.col("time")) - F.unix_micros(prev_time)) > OUTAGE_SILENCE_MINUTES * MINUTE_US
    starts = per_minute.withColumn(
        "_start", (~F.col("up") & (prev_time.isNull() | prev_up | silence)).cast("int"))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.where(~F.col("up")).groupBy("stream_id", "_run").agg(
        F.min("time").alias("start_minute"), F.max("time").alias("end_minute"), F.count(F.lit(1)).alias("minutes"),
    ).drop("_run")


def stream_outage_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Per stream, maximal runs of reported minutes with the master down, broken by an up
    minute or by a silence longer than five minutes."""
    return outage_intervals(_points(Tables(spark, base)))


def _streams_met(sightings: DataFrame, intervals: DataFrame, name: str) -> DataFrame:
    """For each of ``intervals(master_server_id, s, e)`` how many streams have a row in
    ``sightings(master_server_id, stream_id, m)`` with s <= m <= e.

    A stream counts at its first minute in the interval, the one whose previous sighting lies
    before ``s``. So streams are first summed up by (previous, minute), and what is joined does not
    grow with their number. The join is by server and hour."""
    w = Window.partitionBy("master_server_id", "stream_id").orderBy("m")
    steps = (sightings.withColumn("previous", F.coalesce(F.lag("m").over(w), F.lit(-1)))
             .groupBy("master_server_id", "m", "previous").agg(F.count("*").alias("n"))
             .withColumn("hour", F.floor(F.col("m") / 60)))
    hours = intervals.withColumn("hour", F.explode(F.sequence(F.floor(F.col("s") / 60), F.floor(F.col("e") / 60))))
    return (hours.join(steps, ["master_server_id", "hour"]).where("m between s and e and previous < s")
            .groupBy("master_server_id", "s", "e").agg(F.sum("n").alias(name)))


def outage_causes(points: DataFrame) -> DataFrame:
    """For every outage and master server of its stream meanwhile: how many other streams that
    server had, how many of them were down as well, and what that says about the cause."""
    points = points.where("stream_id != 'null'").withColumn("m", F.floor(F.unix_micros("time") / F.lit(MINUTE_US)))
    down = points.groupBy("stream_id", "m").agg((~F.coalesce(F.bool_or("master_status"), F.lit(False))).alias("down"))
    seen = (points.where("master_server_id != 'null'").select("master_server_id", "stream_id", "m").distinct()
            .join(down, ["stream_id", "m"]))
    minute = lambda c: F.floor(F.unix_micros(c) / F.lit(MINUTE_US))
    outages = outage_intervals(points).select("stream_id", "start_minute", "end_minute", minute("start_minute").alias("s"),
                                              minute("end_minute").alias("e"))
    # Runs of one stream do not overlap, so this join stays as small as its points.
    on = (outages.join(seen, "stream_id").where("m between s and e")
          .select(*outages.columns, "master_server_id").distinct())
    intervals = on.select("master_server_id", "s", "e").distinct()
    key = ["master_server_id", "s", "e"]
    met = (on.join(_streams_met(seen, intervals, "seen"), key)
           .join(_streams_met(seen.where("down"), intervals, "down"), key))
    # The stream of the outage itself is among both.
    peers, peers_down = F.col("seen") - 1, F.col("down") - 1
    cause = F.when(peers == 0, "unknown").when(peers_down * 2 > peers, "server").otherwise("stream")
    return met.select("stream_id", "start_minute", "end_minute", "master_server_id", peers.alias("peers"),
                      peers_down.alias("peers_down"), cause.alias("cause"))


def stream_outage_causes(spark: SparkSession, base: str) -> DataFrame:
    """For every stream outage, whether the stream alone failed or its master server."""
    return outage_causes(materialize(_points(Tables(spark, base)), "points"))


def stream_drop_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per stream, the share of dropped blocks over the window."""
    t = Tables(spark, base)
    pts = _points(t).where(
        (F.col("stream_id") != "null") & F.col("drop_block_count").isNotNull() & F.col("recv_block_count").isNotNull())
    agg = pts.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("points"), F.sum("drop_block_count").alias("drops"),
        F.sum("recv_block_count").alias("received"))
    total = F.col("drops") + F.col("received")
    return agg.select("stream_id", "points", "drops", "received",
                      F.when(total != 0, F.col("drops") / total).alias("drop_rate"))


def stream_codec_mix(spark: SparkSession, base: str) -> DataFrame:
    """Distinct streams and points per video codec and resolution and audio codec."""
    flat = status_flatten_of(Tables(spark, base).status_snapshots).where(F.col("stream_id") != "null")
    return flat.groupBy("video_codec", "video_width", "video_height", "audio_codec").agg(
        F.countDistinct("stream_id").alias("streams"), F.count(F.lit(1)).alias("points"))


def duplicate_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Polls that landed more than once (equal feed, poll time and body text)."""
    snaps = Tables(spark, base).status_snapshots
    # Group on a digest and the length of the body, not the body itself, so the shuffle
    # moves a few bytes per snapshot instead of the whole document.
    keyed = snaps.select("snapshot_id", "feed", "polled_at", F.sha2("body", 256).alias("_h"),
                         F.length("body").alias("_n"))
    groups = keyed.groupBy("feed", "polled_at", "_h", "_n").agg(
        F.count(F.lit(1)).alias("copies"), F.min("snapshot_id").alias("kept"),
        F.sort_array(F.collect_list("snapshot_id")).alias("snapshot_ids"))
    return groups.where(F.col("copies") >= 2).select("feed", "polled_at", "kept", "copies", "snapshot_ids")


def feed_poll_gaps(spark: SparkSession, base: str, start: datetime = WINDOW_START,
                   end: datetime = WINDOW_END) -> DataFrame:
    """Per feed, runs of minutes in the window without any landed snapshot."""
    snaps = Tables(spark, base).status_snapshots
    covered = snaps.select("feed", minute_of(F.col("polled_at")).alias("minute")).distinct()
    spine = snaps.select("feed").distinct().select("feed", bucket_explode(start, end).alias("minute"))
    uncovered = spine.join(covered, ["feed", "minute"], "left_anti")
    return islands(uncovered, ["feed"], "minute", MINUTE_US).select(
        "feed", F.col("run_start").alias("gap_start"), F.col("run_end").alias("gap_end"), F.col("length").alias("minutes"))


def relay_components(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of master and forward servers linked by the streams they relay."""
    flat = status_flatten_of(Tables(spark, base).status_snapshots)
    ids = flat.select(F.explode(F.array("master_server_id", "forward_server_id")).alias("v")).where(F.col("v") != "null")
    edges = flat.where((F.col("master_server_id") != "null") & (F.col("forward_server_id") != "null")).select(
        F.col("master_server_id").alias("src"), F.col("forward_server_id").alias("dst"))
    comp = connected_components(ids.distinct(), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("v").alias("server_id"), "component", "size")


def _escape_tag(col: Column) -> Column:
    return F.regexp_replace(col, r"([, =])", r"\\$1")


def _number(col: Column) -> Column:
    # Fixed-point text with trailing zeros removed: never scientific notation. A double has at
    # most 17 digits, which the shorter form holds from a thousandth up.
    text = F.when((F.abs(col) >= 1e-3) | (col == 0), F.format_string("%.20f", col)).otherwise(
        F.format_string("%.345f", col))
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def line_protocol_of(points: DataFrame, measurement: str = "stream_status") -> DataFrame:
    """One line-protocol line per point: tags with empty values omitted, non-null fields in
    column order, time in nanoseconds."""
    tag_parts = [F.when(F.col(t) != "", F.concat(F.lit(f"{t}="), _escape_tag(F.col(t)))) for t in TAGS]
    field_parts = []
    for f, kind in zip(FIELDS, ["s"] * 4 + ["b"] * 2 + ["d"] * 10):
        c = F.col(f)
        if kind == "s":
            v = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('\\"')), F.lit('"'))
        elif kind == "b":
            v = F.when(c, F.lit("t")).otherwise(F.lit("f"))
        else:
            v = _number(c)
        field_parts.append(F.when(c.isNotNull(), F.concat(F.lit(f"{f}="), v)))
    head = F.concat_ws(",", F.lit(measurement), *tag_parts)
    fields = F.concat_ws(",", *field_parts)
    ns = (F.unix_micros(F.col("time")) * F.lit(1000)).cast("string")
    return points.select("stream_id", "time", F.concat_ws(" ", head, fields, ns).alias("line"))


def line_protocol_export(spark: SparkSession, base: str, measurement: str = "stream_status",
                         out: str | None = None) -> DataFrame:
    """The ingested stream points as line-protocol text lines, written to ``out`` as text."""
    return delivered(line_protocol_of(_points(Tables(spark, base)), measurement), write_line_protocol, out, "lines")


def write_line_protocol(lines: DataFrame, path: str) -> None:
    """Write lines as text files, one line per point, for a time-series database loader."""
    lines.select("line").write.mode("errorifexists").text(path)
