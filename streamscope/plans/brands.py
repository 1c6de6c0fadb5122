"""Per-brand bandwidth and users from the pre-rolled brand totals.

A brand's bandwidth series are the ``server_brand`` values that start with its release id
(so ``r1`` also feeds on ``r10``...); its user series is the exact release id. The value is
the latest of the three largest recent points, truncated to a whole number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.defaults import DEFAULT_AS_OF, EXPORT_TICK_FIRST, EXPORT_TICK_LAST, minutes
from streamscope.functions.columns import to_gbps
from streamscope.operators.matching import contains_matches
from streamscope.operators.timeseries import Ticks, epoch_us, scan_window
from streamscope.sources.tables import Tables

BRAND_LOOKBACK = minutes(10)
UNIT_PRIORITY = ("opt", "spc")


def resolved_brands(brands: DataFrame) -> DataFrame:
    """One row per distinct brand text: unit and release id from its 'opt' row, else 'spc'."""
    prio = F.when(F.col("business_unit") == "opt", F.lit(0)).otherwise(F.lit(1))
    return (
        brands.where(F.col("business_unit").isin(*UNIT_PRIORITY))
        .groupBy("brand")
        .agg(F.min_by(F.struct("business_unit", "release_id"), F.struct(prio, F.col("release_id"))).alias("r"))
        .select("brand", "r.business_unit", "r.release_id")
    )


def brand_series(series: DataFrame, resolved: DataFrame) -> DataFrame:
    """(server_brand, brand, release_id, match) for series values starting with a brand's
    release id; 'exact' when equal."""
    pairs = contains_matches(series.select("server_brand"), "server_brand", resolved, "release_id", prefix_only=True)
    return pairs.select(
        "server_brand", "brand", "release_id",
        F.when(F.col("server_brand") == F.col("release_id"), F.lit("exact")).otherwise(F.lit("prefix")).alias("match"),
    )


def top_k_pick(cands: DataFrame, keys: list[str], value: str, k: int = 3, pick: str = "latest") -> DataFrame:
    """Per keys: among the k largest values (ties: earlier time first), the one with the
    latest time (equal times: the larger) for ``pick="latest"``, or the smallest of them for
    ``pick="smallest"``. The row_number filter becomes a window group limit that trims each
    partition to k rows per key before the shuffle, so a hot key costs k rows per task."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col("time").asc())
    top = cands.where(F.col(value).isNotNull()).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if pick == "smallest":
        return top.groupBy(*keys).agg(F.min(value).alias(value))
    if pick != "latest":
        raise ValueError(f"unknown pick {pick!r}")
    return top.groupBy(*keys).agg(F.max_by(F.col(value), F.struct("time", value)).alias(value))


def brand_values(agg: DataFrame, brands: DataFrame, ticks: Ticks, pick: str = "latest") -> DataFrame:
    """Per tick and brand: business_unit, release_id, bandwidth_gbps, users."""
    resolved = resolved_brands(brands)
    rows = scan_window(agg, ticks).distinct()
    series = brand_series(rows, resolved)
    # Assign each candidate row to every tick whose [tick - lookback, tick] holds it.
    first_us = epoch_us(ticks.first)
    step_us = int(ticks.every.total_seconds() * 1_000_000)
    look_us = int(ticks.lookback.total_seconds() * 1_000_000)
    us = F.unix_micros("time")
    k_lo = F.greatest(F.ceil((us - F.lit(first_us)) / F.lit(step_us)), F.lit(0)).cast("long")
    k_hi = F.least(F.floor((us + F.lit(look_us) - F.lit(first_us)) / F.lit(step_us)),
                   F.lit(ticks.count - 1)).cast("long")
    ticked = rows.where(k_lo <= k_hi).select(
        "time", "server_brand", "bandwidth_sum", "users_sum",
        F.explode(F.transform(F.sequence(k_lo, k_hi), lambda k: F.timestamp_micros(F.lit(first_us) + k * F.lit(step_us)))).alias("tick"),
    )
    cands = ticked.join(series, "server_brand")
    bw = top_k_pick(cands.select("tick", "brand", "time", "bandwidth_sum"), ["tick", "brand"], "bandwidth_sum",
                    pick=pick)
    users = top_k_pick(cands.where(F.col("match") == "exact").select("tick", "brand", "time", "users_sum"),
                       ["tick", "brand"], "users_sum", pick=pick)
    spine = resolved.select("brand", "business_unit", "release_id", ticks.explode().alias("tick"))
    out = spine.join(bw, ["tick", "brand"], "left").join(users, ["tick", "brand"], "left")
    return out.select(
        "tick", "brand", "business_unit", "release_id",
        to_gbps(F.coalesce(F.col("bandwidth_sum").cast("long"), F.lit(0))).alias("bandwidth_gbps"),
        F.coalesce(F.col("users_sum").cast("long"), F.lit(0)).alias("users"),
    )


def brand_report_of(brands: DataFrame, agg: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                    pick: str = "latest") -> DataFrame:
    return brand_values(agg, brands, Ticks.single(as_of, BRAND_LOOKBACK), pick).drop("tick")


def brand_report(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per brand at ``as_of``: recent bandwidth (prefix series) and users (exact series)."""
    t = Tables(spark, base)
    return brand_report_of(t.brands, t.aggregated_bandwidth_users, as_of)


def brand_report_history(spark: SparkSession, base: str, first: datetime = EXPORT_TICK_FIRST,
                         last: datetime = EXPORT_TICK_LAST) -> DataFrame:
    """Per-brand bandwidth and users backfilled at every two-minute export tick."""
    t = Tables(spark, base)
    ticks = Ticks.between(first, last, minutes(2), BRAND_LOOKBACK)
    return brand_values(t.aggregated_bandwidth_users, t.brands, ticks).select(
        "tick", "brand", "bandwidth_gbps", "users")


def brand_series_map(spark: SparkSession, base: str) -> DataFrame:
    """Which brand series values feed which brand, and whether by prefix or exact id."""
    t = Tables(spark, base)
    series = t.aggregated_bandwidth_users.select("server_brand").where(F.col("server_brand").isNotNull())
    return brand_series(series, resolved_brands(t.brands))


def unmatched_brand_series(spark: SparkSession, base: str) -> DataFrame:
    """Series values of the brand totals that feed no configured brand."""
    t = Tables(spark, base)
    agg = t.aggregated_bandwidth_users
    matched = brand_series(agg.where(F.col("server_brand").isNotNull()), resolved_brands(t.brands)).select(
        "server_brand").distinct()
    per_series = agg.groupBy("server_brand").agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("bandwidth_sum"), F.lit(0.0)).alias("bandwidth_sum"),
    )
    return per_series.join(matched, per_series["server_brand"].eqNullSafe(matched["server_brand"]), "left_anti")


def release_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ordered brand pairs whose release ids are equal ('shared') or where one is a proper
    prefix of the other ('prefix'): such brands count the same bandwidth twice."""
    resolved = resolved_brands(Tables(spark, base).brands)
    other = resolved.select(F.col("brand").alias("other_brand"), F.col("release_id").alias("other_release_id"))
    pairs = contains_matches(other, "other_release_id", resolved, "release_id", prefix_only=True)
    pairs = pairs.join(other, "other_release_id")
    return pairs.where(F.col("brand") != F.col("other_brand")).select(
        "brand", "release_id", "other_brand", "other_release_id",
        F.when(F.col("release_id") == F.col("other_release_id"), F.lit("shared")).otherwise(F.lit("prefix")).alias("kind"),
    )


def brand_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Brand names named in brand edit requests, resolved to unit and release id."""
    t = Tables(spark, base)
    names = t.change_requests.where((F.col("form") == "brand") & F.col("name").isNotNull()).select("name").distinct()
    resolved = resolved_brands(t.brands)
    out = names.join(resolved, names["name"] == resolved["brand"], "left")
    return out.select(
        "name", "business_unit", "release_id",
        F.when(F.col("brand").isNotNull(), F.lit("found")).otherwise(F.lit("unknown")).alias("status"),
    )
