"""Sliding peaks of the fleet minute totals at every export tick (historical backfill)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.defaults import WINDOW_END, WINDOW_START, minutes
from streamscope.functions.columns import kth_largest
from streamscope.operators.timeseries import epoch_us
from streamscope.plans.fleet import fleet_minute_totals_of
from streamscope.sources.tables import Tables


def sliding_peaks(totals: DataFrame, first_tick: datetime, last_tick: datetime, lookback: timedelta,
                  every: timedelta, fleets: DataFrame | None = None) -> DataFrame:
    """Per fleet and tick t: the minutes in [t - lookback, t), and the third-highest
    bandwidth and users among them (0 with fewer than three). Every fleet at every tick.
    ``fleets`` gives their names where that takes less than computing ``totals`` twice."""
    first_us = epoch_us(first_tick)
    step = int(every.total_seconds() * 1_000_000)
    look = int(lookback.total_seconds() * 1_000_000)
    count = int((last_tick - first_tick) / every) + 1
    m = F.unix_micros("minute")
    # Minute m is in the windows of ticks t with m < t <= m + lookback.
    k_lo = F.greatest(F.floor((m - F.lit(first_us)) / F.lit(step)) + 1, F.lit(0)).cast("long")
    k_hi = F.least(F.floor((m + F.lit(look) - F.lit(first_us)) / F.lit(step)), F.lit(count - 1)).cast("long")
    ticked = totals.where(k_lo <= k_hi).select(
        "fleet", "bandwidth_gbps", "users",
        F.explode(F.sequence(k_lo, k_hi)).alias("_k"))
    peaks = ticked.groupBy("fleet", "_k").agg(
        F.count(F.lit(1)).alias("minutes"),
        kth_largest(F.col("bandwidth_gbps"), 3).alias("_bw"), kth_largest(F.col("users"), 3).alias("_u"))
    spine = (fleets or totals.select("fleet").distinct()).select(
        "fleet", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("_k"))
    out = spine.join(peaks, ["fleet", "_k"], "left")
    return out.select(
        "fleet", F.timestamp_micros(F.lit(first_us) + F.col("_k") * F.lit(step)).alias("tick"),
        F.coalesce(F.col("minutes"), F.lit(0)).cast("long").alias("minutes"),
        F.coalesce(F.col("_bw"), F.lit(0.0)).alias("bandwidth_gbps_peak"),
        F.coalesce(F.col("_u"), F.lit(0)).cast("long").alias("users_peak"))


def sliding_peak(spark: SparkSession, base: str, lookback: timedelta = minutes(10),
                 every: timedelta = minutes(2)) -> DataFrame:
    """Third-highest fleet minute totals in the trailing lookback at every export tick."""
    totals = fleet_minute_totals_of(Tables(spark, base).vod_server_stat)
    return sliding_peaks(totals, WINDOW_START + lookback, WINDOW_END, lookback, every)
