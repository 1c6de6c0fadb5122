"""On-demand (vod) fleet figures: per-server first samples, fleet minute totals and the
nine spike-resistant peaks the fleet report and metric export carry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.defaults import DEFAULT_AS_OF, EXPORT_TICK_FIRST, EXPORT_TICK_LAST, minutes
from streamscope.functions.columns import to_gbps
from streamscope.operators.filters import tag_condition, tag_filter
from streamscope.operators.timeseries import (
    Ticks, minute_firsts, tick_minute_sums, window_peaks,
)
from streamscope.sources.tables import Tables

FLEETS = ("pm", "mrt")
VOD_LOOKBACK = minutes(10)

# Metric names in report order: fleet metrics, then the on-demand tracker audience.
VOD_METRICS = [
    "pm_bandwidth", "pm_users", "pm_mobile_bandwidth", "pm_mobile_users",
    "mrt_bandwidth", "mrt_users", "mrt_mobile_bandwidth", "mrt_mobile_users",
    "vod_tracker_users",
]


# Device-type substrings that mark mobile samples, per fleet (case-sensitive).
MOBILE_MARKERS = {"pm": ["MOBILE", "mfc-mobile"], "mrt": ["MOBILE"]}


def is_mobile(fleet: Column, dev_type: Column) -> Column:
    """Mobile device types: 'MOBILE' or 'mfc-mobile' inside dev_type for pm, 'MOBILE' for
    mrt; case-sensitive; a null dev_type is not mobile."""
    pm = tag_condition(contains_any={"dev_type": MOBILE_MARKERS["pm"]})
    mrt = tag_condition(contains_any={"dev_type": MOBILE_MARKERS["mrt"]})
    return F.when(fleet == "pm", pm).otherwise(mrt)


def production_shared(vod: DataFrame) -> DataFrame:
    """Production servers of the shared brand: env_id exactly 'PROD', server_brand 'all'."""
    return tag_filter(vod, equals={"env_id": "PROD", "server_brand": "all"})


def _fleet_values() -> dict[str, Column]:
    mobile = is_mobile(F.col("fleet"), F.col("dev_type"))
    return {
        "bandwidth": F.col("out_bw_bps"),
        "users": F.col("online_user_count"),
        "mobile_bandwidth": F.when(mobile, F.col("out_bw_bps")),
        "mobile_users": F.when(mobile, F.col("online_user_count")),
    }


def vod_peaks(vod: DataFrame, vod_trackers: DataFrame, ticks: Ticks) -> DataFrame:
    """Per tick, the nine report metrics as (tick, metric, value)."""
    values = _fleet_values()
    sums = tick_minute_sums(production_shared(vod), ["fleet"], ["server_id"], values, ticks)
    peaks = window_peaks(sums, ["fleet"], list(values), ticks, {n: True for n in values})
    fleet_long = peaks.select(
        "tick",
        F.explode(F.array(*[
            F.struct(
                F.concat(F.col("fleet"), F.lit("_" + n)).alias("metric"),
                (to_gbps(F.col(n)) if n.endswith("bandwidth") else F.col(n).cast("double")).alias("value"),
            )
            for n in values
        ])).alias("m"),
    ).select("tick", "m.metric", "m.value")

    trk_values = {"vod_tracker_users": F.col("online_user_count")}
    production = vod_trackers.where(F.col("env_id") == "PROD").withColumn("_all", F.lit(1))
    trk_sums = tick_minute_sums(production, ["_all"], ["server_id"], trk_values, ticks)
    trk = window_peaks(trk_sums, ["_all"], list(trk_values), ticks, {"vod_tracker_users": True}).select(
        "tick", F.lit("vod_tracker_users").alias("metric"), F.col("vod_tracker_users").cast("double").alias("value")
    )
    measured = fleet_long.unionByName(trk)
    spine = ticks.spine(vod.sparkSession).select(
        "tick", F.explode(F.array(*[F.lit(m) for m in VOD_METRICS])).alias("metric")
    )
    return spine.join(measured, ["tick", "metric"], "left").select(
        "tick", "metric", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def vod_report_of(vod: DataFrame, vod_trackers: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return vod_peaks(vod, vod_trackers, Ticks.single(as_of, VOD_LOOKBACK)).drop("tick")


def vod_report(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The nine on-demand figures at ``as_of``: 10-minute third-highest minute totals."""
    t = Tables(spark, base)
    return vod_report_of(t.vod_server_stat, t.vod_tracker_stat, as_of)


def vod_report_history(spark: SparkSession, base: str, first: datetime = EXPORT_TICK_FIRST,
                       last: datetime = EXPORT_TICK_LAST) -> DataFrame:
    """The nine on-demand figures backfilled at every two-minute export tick."""
    t = Tables(spark, base)
    ticks = Ticks.between(first, last, minutes(2), VOD_LOOKBACK)
    return vod_peaks(t.vod_server_stat, t.vod_tracker_stat, ticks)


def server_minute_first_of(vod: DataFrame) -> DataFrame:
    firsts = minute_firsts(
        vod, ["fleet", "server_id"], {"out_bw_bps": F.col("out_bw_bps"), "online_user_count": F.col("online_user_count")}
    )
    return firsts.where(F.col("out_bw_bps").isNotNull() | F.col("online_user_count").isNotNull())


def server_minute_first(spark: SparkSession, base: str) -> DataFrame:
    """Per on-demand server and minute, the earliest non-null bandwidth and audience."""
    return server_minute_first_of(Tables(spark, base).vod_server_stat)


def minute_totals(firsts: DataFrame) -> DataFrame:
    """Per fleet and minute, the sums of the first values of its servers."""
    return firsts.groupBy("fleet", "minute").agg(
        F.count("out_bw_bps").alias("servers"),
        to_gbps(F.sum("out_bw_bps")).alias("bandwidth_gbps"),
        F.coalesce(F.sum("online_user_count"), F.lit(0)).cast("long").alias("users"),
    )


def fleet_minute_totals_of(vod: DataFrame) -> DataFrame:
    return minute_totals(server_minute_first_of(production_shared(vod)))


def fleet_minute_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per fleet and minute, the sum of each production server's first sample."""
    return fleet_minute_totals_of(Tables(spark, base).vod_server_stat)
