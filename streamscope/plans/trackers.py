"""Live tracker figures: servers map to trackers by server-code containment, samples are
summed per half-minute bucket, and the report keeps the third-highest bucket."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.defaults import DEFAULT_AS_OF, EXPORT_TICK_FIRST, EXPORT_TICK_LAST, minutes
from streamscope.functions.columns import bucket_start, kth_largest, to_gbps
from streamscope.operators.matching import contains_matches
from streamscope.operators.timeseries import Ticks, epoch_us, scan_window
from streamscope.sources.tables import Tables

HALF_MINUTE_US = 30_000_000
TRACKER_LOOKBACK = minutes(5)


def tracker_server_map_of(live: DataFrame, trackers: DataFrame) -> DataFrame:
    """(server_id, tracker) for each distinct live tracker server and tracker whose
    server_code the server id contains."""
    return contains_matches(live.select("server_id"), "server_id", trackers.select("tracker", "server_code"),
                            "server_code").select("server_id", "tracker")


def tracker_server_map(spark: SparkSession, base: str) -> DataFrame:
    """Which live trackers each tracker server belongs to, by server-code containment."""
    t = Tables(spark, base)
    return tracker_server_map_of(t.live_tracker_stat, t.trackers)


def tracker_bucket_totals(live: DataFrame, trackers: DataFrame) -> DataFrame:
    """Per tracker and 30-second bucket: rows, bandwidth and users sums (identical rows once)."""
    rows = live.distinct()
    mapping = tracker_server_map_of(rows, trackers)
    return rows.join(mapping, "server_id").groupBy(
        "tracker", bucket_start(F.col("time"), HALF_MINUTE_US).alias("bucket")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bandwidth").alias("bandwidth"),
        F.sum("online_count").alias("users"),
    )


def tracker_bucket_sums(spark: SparkSession, base: str) -> DataFrame:
    """Raw half-minute sums per live tracker over the whole window."""
    t = Tables(spark, base)
    return tracker_bucket_totals(t.live_tracker_stat, t.trackers)


def tracker_report_of(trackers: DataFrame, live: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    recent = live.where(
        (F.col("time") > F.lit(as_of - TRACKER_LOOKBACK)) & (F.col("time") <= F.lit(as_of))
    )
    buckets = tracker_bucket_totals(recent, trackers)
    peaks = buckets.groupBy("tracker").agg(
        kth_largest(F.col("users"), 3).alias("users"),
        kth_largest(F.col("bandwidth"), 3).alias("bandwidth"),
    )
    return trackers.join(peaks, "tracker", "left").select(
        "tracker", "server_code",
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        to_gbps(F.coalesce(F.col("bandwidth"), F.lit(0))).alias("bandwidth_gbps"),
    )


def tracker_report(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per live tracker: third-highest half-minute users and bandwidth over five minutes."""
    t = Tables(spark, base)
    return tracker_report_of(t.trackers, t.live_tracker_stat, as_of)


def tracker_report_history_of(trackers: DataFrame, live: DataFrame, ticks: Ticks) -> DataFrame:
    """The tracker report at every tick; ticks fall on the edges of half-minute buckets.

    Samples are summed once per tracker and bucket, those exactly on the bucket's start apart
    from the others: the oldest bucket of a lookback leaves them out, and the newest holds
    nothing else. Only these sums are copied to the ticks that include them.
    """
    first, every, lookback = epoch_us(ticks.first), ticks.every_min * 60_000_000, ticks.lookback_min * 60_000_000
    if first % HALF_MINUTE_US:
        raise ValueError("ticks must fall on half minutes")
    rows = scan_window(live, ticks).distinct()
    bucket = bucket_start(F.col("time"), HALF_MINUTE_US)
    sums = rows.join(tracker_server_map_of(rows, trackers), "server_id").groupBy(
        "tracker", bucket.alias("bucket"), (F.col("time") == bucket).alias("at_start")).agg(
        F.sum("bandwidth").alias("bandwidth"), F.sum("online_count").alias("users"))
    start = F.unix_micros("bucket") - F.lit(first)
    earliest = F.when(F.col("at_start"), start).otherwise(start + HALF_MINUTE_US)
    latest = start + lookback - F.when(F.col("at_start"), F.lit(1)).otherwise(F.lit(0))
    low = F.greatest(F.ceil(earliest / every), F.lit(0))
    high = F.least(F.floor(latest / every), F.lit(ticks.count - 1))
    seen = sums.where(low <= high).withColumn("turn", F.explode(F.sequence(low, high)))
    tick = F.timestamp_micros(F.lit(first) + F.col("turn") * F.lit(every))
    peaks = (seen.groupBy("tracker", tick.alias("tick"), "bucket")
             .agg(F.sum("bandwidth").alias("bandwidth"), F.sum("users").alias("users"))
             .groupBy("tracker", "tick").agg(kth_largest(F.col("users"), 3).alias("users"),
                                             kth_largest(F.col("bandwidth"), 3).alias("bandwidth")))
    return trackers.select("tracker", "server_code", ticks.explode().alias("tick")).join(
        peaks, ["tracker", "tick"], "left").select(
        "tick", "tracker", "server_code", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        to_gbps(F.coalesce("bandwidth", F.lit(0))).alias("bandwidth_gbps"))


def tracker_report_history(spark: SparkSession, base: str) -> DataFrame:
    """The live tracker report backfilled at every two-minute export tick."""
    t = Tables(spark, base)
    ticks = Ticks.between(EXPORT_TICK_FIRST, EXPORT_TICK_LAST, minutes(2), TRACKER_LOOKBACK)
    return tracker_report_history_of(t.trackers, t.live_tracker_stat, ticks)
