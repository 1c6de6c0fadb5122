"""Data-quality and configuration audits: late rows, conflicting points, unmatched or
overlapping ids, IP conflicts, brand/device totals and approximate fleet statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.defaults import DEFAULT_AS_OF, minutes
from streamscope.functions.columns import bucket_start
from streamscope.operators.matching import contains_matches
from streamscope.operators.ordered import running_max_before, with_table_order
from streamscope.plans.fleet import server_minute_first_of
from streamscope.plans.groups import member_ids
from streamscope.sources.tables import Tables, table_path, SCHEMAS

MEASUREMENT_TABLES = ["vod_server_stat", "prt_server_stat", "live_tracker_stat", "vod_tracker_stat",
                      "aggregated_bandwidth_users"]
HOUR_US = 3_600_000_000
SERIES_KEY = ["fleet", "server_id", "env_id", "server_brand", "dev_type", "time"]


def late_row_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per measurement table, how far rows land behind the largest earlier time."""
    parts = []
    for name in MEASUREMENT_TABLES:
        rows = with_table_order(spark, table_path(base, name), SCHEMAS[name]).select("_pos", "time")
        lat = running_max_before(rows, "_pos", "time", "_prev_max")
        late_us = F.greatest(F.unix_micros("_prev_max") - F.unix_micros("time"), F.lit(0))
        parts.append(lat.select(F.coalesce(late_us, F.lit(0)).alias("_late")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_late") > 60_000_000).alias("late_rows"),
            F.coalesce(F.max("_late"), F.lit(0)).alias("_max"),
            F.count_if(F.col("_late") > 600_000_000).alias("late_over_10m"),
        ).select(F.lit(name).alias("table_name"), "rows", "late_rows",
                 F.floor(F.col("_max") / 1_000_000).cast("long").alias("max_lateness_seconds"), "late_over_10m"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_points(spark: SparkSession, base: str) -> DataFrame:
    """Series keys and times whose rows disagree on (out_bw_bps, online_user_count)."""
    vod = Tables(spark, base).vod_server_stat
    return vod.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("out_bw_bps", "online_user_count")).alias("variants"),
    ).where(F.col("variants") > 1).select(*SERIES_KEY, "rows", "variants")


def ungrouped_servers(spark: SparkSession, base: str) -> DataFrame:
    """Relay and tracker servers whose ids contain no member id of their role."""
    t = Tables(spark, base)
    members = member_ids(t.group_members)
    parts = []
    for role, facts in (("prt", t.prt_server_stat), ("trackers", t.live_tracker_stat)):
        pats = members.where(F.col("role") == role).select("member_id").distinct()
        matched = contains_matches(facts.select("server_id"), "server_id", pats, "member_id").select("server_id").distinct()
        stats = facts.groupBy("server_id").agg(
            F.count(F.lit(1)).alias("samples"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
        parts.append(stats.join(matched, "server_id", "left_anti").select(
            F.lit(role).alias("role"), "server_id", "samples", "first_seen", "last_seen"))
    return parts[0].unionByName(parts[1])


def silent_group_members(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Members that no server of their role matched in the half hour before ``as_of``."""
    t = Tables(spark, base)
    members = member_ids(t.group_members)
    parts = []
    for role, facts in (("prt", t.prt_server_stat), ("trackers", t.live_tracker_stat)):
        upto = facts.where(F.col("time") <= F.lit(as_of))
        per_server = upto.groupBy("server_id").agg(
            F.max("time").alias("last_time"),
            F.count_if(F.col("time") >= F.lit(as_of - minutes(30))).alias("recent"))
        pats = members.where(F.col("role") == role).select("member_id").distinct()
        hits = contains_matches(per_server.select("server_id"), "server_id", pats, "member_id").join(
            per_server, "server_id")
        per_member = hits.groupBy("member_id").agg(
            F.max("last_time").alias("last_seen"), F.sum("recent").alias("recent"))
        m = members.where(F.col("role") == role).join(per_member, "member_id", "left")
        parts.append(m.where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(
            "group_name", "role", "member_id", "last_seen"))
    return parts[0].unionByName(parts[1])


def member_id_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Ordered member pairs of one role where the first id occurs inside the second."""
    members = member_ids(Tables(spark, base).group_members)
    other = members.select(F.col("role").alias("_r"), F.col("group_name").alias("other_group"),
                           F.col("member_id").alias("other_member_id"))
    pairs = contains_matches(other.select("other_member_id"), "other_member_id", members, "member_id")
    pairs = pairs.join(other, "other_member_id").where(
        (F.col("role") == F.col("_r")) & (F.col("member_id") != F.col("other_member_id")))
    return pairs.select("role", "group_name", "member_id", "other_group", "other_member_id",
                        (F.col("group_name") == F.col("other_group")).alias("same_group")).distinct()


def host_ip_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """IPs held by more than one host of a monitor's inventory."""
    hosts = Tables(spark, base).hosts
    return hosts.groupBy("monitor", "ip").agg(
        F.count(F.lit(1)).alias("hosts"), F.sort_array(F.collect_list("hostid")).alias("hostids"),
        F.min("hostid").alias("first_hostid"),
    ).where(F.col("hosts") >= 2)


def brand_device_totals(spark: SparkSession, base: str) -> DataFrame:
    """Audience and bandwidth per brand tag and device type over all on-demand samples."""
    vod = Tables(spark, base).vod_server_stat
    return vod.groupBy("server_brand", "dev_type").agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum("online_user_count"), F.lit(0)).alias("users"),
        F.coalesce(F.sum("out_bw_bps"), F.lit(0)).alias("bandwidth"),
    )


def distinct_servers_approx(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Rows and approximate distinct servers (HyperLogLog++) per fleet and hour."""
    vod = Tables(spark, base).vod_server_stat
    hour = bucket_start(F.col("time"), HOUR_US)
    return vod.groupBy("fleet", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("server_id", rsd).alias("servers"))


def server_bandwidth_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of per-server minute bandwidth per fleet."""
    firsts = server_minute_first_of(Tables(spark, base).vod_server_stat).where(F.col("out_bw_bps").isNotNull())
    q = F.percentile_approx("out_bw_bps", [0.5, 0.95, 0.99], accuracy)
    return firsts.groupBy("fleet").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "fleet", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def heavy_hitter_servers(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Servers sending at least ``min_share`` of all on-demand samples.

    Counts are exact: a partial count per server is combined map-side before the shuffle,
    so even a server sending a third of all rows costs one row per map task.
    """
    vod = Tables(spark, base).vod_server_stat
    per_server = vod.groupBy("server_id").agg(F.count(F.lit(1)).alias("samples"))
    total = vod.select(F.count(F.lit(1))).scalar()
    return per_server.where(F.col("samples") >= total * F.lit(min_share)).select(
        "server_id", "samples", (F.col("samples") / total).alias("share"))


def server_silences_of(vod: DataFrame, start=None, end=None) -> DataFrame:
    """Per on-demand server, runs of minutes in [start, end) with no sample at all.

    Built from each server's consecutive reported minutes (``lag``), so no server-by-minute
    grid is ever materialised; leading and trailing runs are bounded by the window.
    """
    from streamscope.defaults import WINDOW_END, WINDOW_START
    from streamscope.functions.columns import MINUTE_US, minute_of

    start = start or WINDOW_START
    end = end or WINDOW_END
    reported = vod.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))).select(
        "fleet", "server_id", minute_of(F.col("time")).alias("minute")).distinct()
    w = Window.partitionBy("fleet", "server_id").orderBy("minute")
    m = F.unix_micros("minute")
    prev = F.lag(m).over(w)
    nxt = F.lead(m).over(w)
    first_us = F.lit(int(start.timestamp()) * 1_000_000)
    end_us = F.lit(int(end.timestamp()) * 1_000_000)
    step = F.lit(MINUTE_US)
    marked = reported.select("fleet", "server_id", m.alias("_m"), prev.alias("_prev"), nxt.alias("_next"))
    before = marked.where((F.col("_prev").isNull() & (F.col("_m") > first_us)) | (F.col("_m") - F.col("_prev") > step)).select(
        "fleet", "server_id", F.coalesce(F.col("_prev") + step, first_us).alias("_s"), (F.col("_m") - step).alias("_e"))
    after = marked.where(F.col("_next").isNull() & (F.col("_m") + step < end_us)).select(
        "fleet", "server_id", (F.col("_m") + step).alias("_s"), (end_us - step).alias("_e"))
    runs = before.unionByName(after)
    return runs.select(
        "fleet", "server_id", F.timestamp_micros("_s").alias("silent_from"), F.timestamp_micros("_e").alias("silent_to"),
        ((F.col("_e") - F.col("_s")) / step + 1).cast("long").alias("minutes"))


def server_silences(spark: SparkSession, base: str) -> DataFrame:
    """Per on-demand server, runs of minutes in the window without any sample."""
    return server_silences_of(Tables(spark, base).vod_server_stat)
