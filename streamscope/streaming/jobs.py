"""Structured Streaming jobs: fleet minute totals, sliding peaks, the group report, dead
source alerts and the status ingest, each checkpointed and restartable."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from streamscope.defaults import WINDOW_END, WINDOW_START, minutes
from streamscope.functions.columns import first_value, kth_largest, to_gbps
from streamscope.operators.timeseries import epoch_us
from streamscope.plans.fleet import production_shared
from streamscope.plans.groups import group_names, member_ids
from streamscope.plans.ingest import IngestPaths, ingest_snapshots, read_points
from streamscope.plans.listings import listing_items_of
from streamscope.session import fresh_dir
from streamscope.sources.tables import Tables
from streamscope.streaming.alert_state import EVENT_SCHEMA, STATE_SCHEMA, alerts
from streamscope.streaming.sources import (
    END_MARKER, after, marker_stream, replay, replay_partitions, replayed_table, run_available, table_stream,
    write_end_marker,
)

DEFAULT_DELAY = minutes(30)
# Largest membership list inlined into the per-row match of the streaming group report.
MAX_INLINE_MEMBERS = 100_000
# Listings in one file of a replay; each holds a whole document.
LISTINGS_PER_FILE = 10_000


def _interval(d: timedelta) -> str:
    return f"{int(d.total_seconds())} seconds"


# -- fleet minute totals -------------------------------------------------------------

def fleet_totals_stream(rows: DataFrame, delay: timedelta = DEFAULT_DELAY) -> DataFrame:
    """Streaming per-fleet minute totals of each server's first sample, appended once each
    minute closes under the event-time ``delay``."""
    watermarked = production_shared(rows.withWatermark("time", _interval(delay)))
    firsts = watermarked.groupBy(F.window("time", "1 minute"), "fleet", "server_id").agg(
        first_value(F.col("out_bw_bps"), F.col("time")).alias("bw"),
        first_value(F.col("online_user_count"), F.col("time")).alias("users"))
    firsts = firsts.where(F.col("bw").isNotNull() | F.col("users").isNotNull())
    totals = firsts.groupBy(F.window(F.window_time("window"), "1 minute"), "fleet").agg(
        F.count("bw").alias("servers"), F.sum("bw").alias("_bw"), F.sum("users").alias("_users"))
    return totals.select(
        "window", "fleet", F.col("window.start").alias("minute"), "servers",
        to_gbps(F.col("_bw")).alias("bandwidth_gbps"), F.coalesce(F.col("_users"), F.lit(0)).cast("long").alias("users"))


def _vod_replay(spark: SparkSession, base: str, root: str, delay: timedelta) -> tuple[DataFrame, Callable[[], None]]:
    """The on-demand stats as a stream in the order of time, and how to end it."""
    data = replayed_table(spark, base, "vod_server_stat", f"{root}/data")
    values = {"fleet": END_MARKER, "server_id": END_MARKER, "env_id": "PROD", "server_brand": "all"}
    return (data.unionByName(marker_stream(spark, "vod_server_stat", f"{root}/end")),
            lambda: write_end_marker(spark, "vod_server_stat", f"{root}/end", after(WINDOW_END, delay), values))


def stream_fleet_totals(spark: SparkSession, base: str, delay: timedelta = DEFAULT_DELAY) -> DataFrame:
    """Replay the on-demand stats as a stream and return the appended minute totals."""
    root = fresh_dir(spark, "fleet-totals")
    rows, end = _vod_replay(spark, base, root, delay)
    replay(fleet_totals_stream(rows, delay).drop("window"), f"{root}/out", f"{root}/ckpt", end)
    return spark.read.parquet(f"{root}/out").where(F.col("fleet") != END_MARKER)


# -- group report --------------------------------------------------------------------

def _members_literal(spark: SparkSession, group_members: DataFrame) -> Column:
    """The membership as a literal array of (group_name, role, member_id). Membership is a
    configuration table of fixed size; the count is checked before it is inlined."""
    members = member_ids(group_members)
    n = members.count()
    if n > MAX_INLINE_MEMBERS:
        raise ValueError(f"{n} members exceed the inline limit of {MAX_INLINE_MEMBERS}")
    rows = members.collect()
    return F.array(*[F.struct(F.lit(r["group_name"]).alias("g"), F.lit(r["role"]).alias("r"),
                              F.lit(r["member_id"]).alias("m")) for r in rows])


def group_minutes_stream(samples: DataFrame, members: Column) -> DataFrame:
    """``samples(time, role, server_id, bw, users)`` stream with a watermark on ``time`` -> per
    group, role and minute the sums of each server's first values."""
    firsts = samples.groupBy(
        F.window("time", "1 minute"), "role", "server_id").agg(
        first_value(F.col("bw"), F.col("time")).alias("bw"), first_value(F.col("users"), F.col("time")).alias("users"))
    matched = F.array_distinct(F.transform(
        F.filter(members, lambda m: (m["r"] == F.col("role")) & F.col("server_id").contains(m["m"])),
        lambda m: m["g"]))
    per_group = firsts.select("window", "role", "bw", "users", F.explode(matched).alias("group_name"))
    return per_group.groupBy(F.window(F.window_time("window"), "1 minute"), "group_name", "role").agg(
        F.sum("bw").alias("bw"), F.sum("users").alias("users"))


def group_ticks_stream(minutes_df: DataFrame, every: timedelta = minutes(30)) -> DataFrame:
    """Per group and half-hour tick t, peaks over minutes in [t - 30 min, t)."""
    edge_bw = F.when(F.col("role") == "prt", F.col("bw"))
    edge_u = F.when(F.col("role") == "prt", F.col("users"))
    trk_u = F.when(F.col("role") == "trackers", F.col("users"))
    ticks = minutes_df.groupBy(F.window(F.window_time("window"), _interval(every)), "group_name").agg(
        kth_largest(edge_bw, 3).alias("_bw"), kth_largest(edge_u, 3).alias("_eu"),
        kth_largest(trk_u, 3).alias("_tu"), F.count(trk_u).alias("_tn"))
    full = int(every.total_seconds() // 60)
    return ticks.select(
        F.col("window.end").alias("tick"), "group_name",
        to_gbps(F.coalesce(F.col("_bw"), F.lit(0))).alias("edge_gbps"),
        F.coalesce(F.col("_eu"), F.lit(0)).cast("long").alias("edge_users"),
        F.when(F.col("_tn") < full, F.lit(0)).otherwise(F.coalesce(F.col("_tu"), F.lit(0))).cast("long").alias("tracker_users"))


def stream_group_report(spark: SparkSession, base: str, delay: timedelta = DEFAULT_DELAY) -> DataFrame:
    """Resource group peaks at every half-hour tick, from relay and tracker streams.

    Each table has a watermark and an end marker of its own: the streams advance at different
    speeds, and a minute closes only when the slower one has passed it."""
    t = Tables(spark, base)
    root = fresh_dir(spark, "group-report")

    def samples(name: str) -> DataFrame:
        rows = replayed_table(spark, base, name, f"{root}/{name}")
        return rows.unionByName(marker_stream(spark, name, f"{root}/end/{name}")).withWatermark("time", _interval(delay))

    def end() -> None:
        at = after(WINDOW_END, delay) + minutes(60)
        for name, values in (("prt_server_stat", {"server_brand": "all"}), ("live_tracker_stat", {})):
            write_end_marker(spark, name, f"{root}/end/{name}", at, {"server_id": END_MARKER, **values})

    prt = samples("prt_server_stat").where(F.col("server_brand") == "all").select(
        "time", F.lit("prt").alias("role"), "server_id", F.col("send_bw_bps").alias("bw"), F.col("online_count").alias("users"))
    live = samples("live_tracker_stat").select(
        "time", F.lit("trackers").alias("role"), "server_id", F.lit(None).cast("long").alias("bw"),
        F.col("online_count").alias("users"))
    members = _members_literal(spark, t.group_members)
    stream = group_ticks_stream(group_minutes_stream(prt.unionByName(live), members), minutes(30))
    replay(stream, f"{root}/out", f"{root}/ckpt", end)
    got = spark.read.schema(stream.schema).parquet(f"{root}/out")
    tick_us = int(timedelta(minutes=30).total_seconds() * 1_000_000)
    first_us = epoch_us(WINDOW_START + minutes(30))
    n = int((WINDOW_END - WINDOW_START) / minutes(30))
    spine = group_names(t.group_members).select(
        "group_name",
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")),
                              lambda i: F.timestamp_micros(F.lit(first_us) + i * F.lit(tick_us)))).alias("tick"))
    out = spine.join(got, ["tick", "group_name"], "left")
    return out.select("tick", "group_name",
                      F.coalesce(F.col("edge_gbps"), F.lit(0.0)).alias("edge_gbps"),
                      F.coalesce(F.col("edge_users"), F.lit(0)).alias("edge_users"),
                      F.coalesce(F.col("tracker_users"), F.lit(0)).alias("tracker_users"))


# -- dead source alerts --------------------------------------------------------------

def dead_alerts_stream(listings: DataFrame) -> DataFrame:
    """Alerts, and with ``late`` the listings that came after a newer one of their source
    (``alerted_at`` is the time of the listing)."""
    items = listing_items_of(listings).where(F.col("source_name").isNotNull()).select(
        "source_name", "listing_id", "fetched_at", "item",
        F.coalesce((F.col("bw") == 0) & (F.col("stream_status") == 1), F.lit(False)).alias("dead"),
        F.coalesce(F.col("extra_tag"), F.lit("")).alias("extra_tag"))
    events = items.groupBy("source_name").applyInPandasWithState(
        alerts, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    # Files partitioned by a column need rows of Spark's own format, which an expression makes.
    return events.withColumn("late", F.coalesce("late", F.lit(False)))


def stream_dead_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts when a source turns dead, from source listings streamed in the order of
    ``fetched_at``. Late listings go to a folder of their own, ``late=true``."""
    root = fresh_dir(spark, "dead-alerts")
    rows = replayed_table(spark, base, "source_listings", f"{root}/data", "fetched_at", LISTINGS_PER_FILE)
    run_available(dead_alerts_stream(rows), f"{root}/out", f"{root}/ckpt", state_partitions=replay_partitions(spark),
                  partition_by=["late"])
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/out").where(~F.col("late")).drop("late")


# -- status ingest -------------------------------------------------------------------

def status_ingest_stream(snapshots: DataFrame, paths: IngestPaths, checkpoint: str, available_now: bool = True):
    """Each micro-batch of landed snapshots is flattened, quarantined and upserted. The
    upsert is idempotent, so a batch replayed after a failure changes nothing."""
    spark = snapshots.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_snapshots(spark, batch, paths)

    w = snapshots.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def status_stream_ingest(spark: SparkSession, base: str, files_at_once: int | None = None) -> DataFrame:
    """Stream the landed snapshots into the points table and return the final table."""
    root = fresh_dir(spark, "status-stream")
    paths = IngestPaths(f"{root}/tables")
    status_ingest_stream(table_stream(spark, base, "status_snapshots", files_at_once), paths, f"{root}/ckpt")
    return read_points(spark, paths.points)
