"""Resource-group reports: edge (relay) bandwidth and users and tracker users per group.

Membership is an unanchored, case-sensitive substring match of trimmed member ids inside
server ids; a server counts once per group and may count in several groups.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.defaults import (
    DEFAULT_AS_OF, GROUP_TICK_FIRST, GROUP_TICK_LAST, WINDOW_END, WINDOW_START, minutes,
)
from streamscope.functions.columns import bucket_start, kth_largest, to_gbps, trimmed_id
from streamscope.operators.matching import contains_matches
from streamscope.operators.timeseries import (
    Ticks, bucket_explode, minute_firsts, minute_sums, tick_minute_firsts, window_peaks,
)
from streamscope.session import delivered
from streamscope.sources.tables import Tables

ROLES = ("prt", "trackers")
GROUP_LOOKBACK = minutes(30)


def member_ids(group_members: DataFrame) -> DataFrame:
    """Distinct (group_name, role, member_id): trimmed, blank and null ids dropped."""
    return (
        group_members.select("group_name", "role", trimmed_id(F.col("server_id")).alias("member_id"))
        .where(F.col("member_id").isNotNull() & F.col("role").isin(*ROLES))
        .distinct()
    )


def group_names(group_members: DataFrame) -> DataFrame:
    return group_members.select("group_name").distinct()


def server_group_map(servers: DataFrame, members: DataFrame, role: str) -> DataFrame:
    """(server_id, group_name, matched_members) for the distinct server ids of ``servers``."""
    pats = members.where(F.col("role") == role).select("group_name", "member_id")
    pairs = contains_matches(servers.select("server_id"), "server_id", pats, "member_id")
    return pairs.groupBy("server_id", "group_name").agg(F.countDistinct("member_id").alias("matched_members"))


def group_member_map(members_raw: DataFrame, prt: DataFrame, live: DataFrame) -> DataFrame:
    members = member_ids(members_raw)
    parts = []
    for role, facts in (("prt", prt), ("trackers", live)):
        parts.append(server_group_map(facts, members, role).withColumn("role", F.lit(role)))
    out = parts[0].unionByName(parts[1])
    return out.select("server_id", "group_name", "role", F.col("matched_members").cast("long"))


def _edge_rows(prt: DataFrame) -> DataFrame:
    return prt.where(F.col("server_brand") == "all")


def _edge_values() -> dict:
    return {"edge_bandwidth": F.col("send_bw_bps"), "edge_users": F.col("online_count")}


def _tracker_values() -> dict:
    return {"tracker_users": F.col("online_count")}


def group_peaks(members_raw: DataFrame, prt: DataFrame, live: DataFrame, ticks: Ticks) -> DataFrame:
    """Per tick and group: edge_gbps, edge_users (gaps skipped) and tracker_users (0 when
    any minute of the window has no data); every group at every tick."""
    spark = prt.sparkSession
    members = member_ids(members_raw)

    edge_firsts = tick_minute_firsts(_edge_rows(prt), ["server_id"], _edge_values(), ticks)
    edge_map = server_group_map(edge_firsts, members, "prt").select("server_id", "group_name")
    edge_sums = minute_sums(edge_firsts.join(edge_map, "server_id"), ["group_name"], list(_edge_values()))
    edge = window_peaks(edge_sums, ["group_name"], list(_edge_values()), ticks, {})

    trk_firsts = tick_minute_firsts(live, ["server_id"], _tracker_values(), ticks)
    trk_map = server_group_map(trk_firsts, members, "trackers").select("server_id", "group_name")
    trk_sums = minute_sums(trk_firsts.join(trk_map, "server_id"), ["group_name"], list(_tracker_values()))
    trk = window_peaks(trk_sums, ["group_name"], list(_tracker_values()), ticks, {"tracker_users": True})

    spine = group_names(members_raw).select("group_name", ticks.explode().alias("tick"))
    out = spine.join(edge, ["group_name", "tick"], "left").join(trk, ["group_name", "tick"], "left")
    return out.select(
        "tick",
        "group_name",
        to_gbps(F.coalesce(F.col("edge_bandwidth"), F.lit(0))).alias("edge_gbps"),
        F.coalesce(F.col("edge_users"), F.lit(0)).cast("long").alias("edge_users"),
        F.coalesce(F.col("tracker_users"), F.lit(0)).cast("long").alias("tracker_users"),
    )


def resource_group_report_of(members_raw, prt, live, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return group_peaks(members_raw, prt, live, Ticks.single(as_of, GROUP_LOOKBACK)).drop("tick")


def write_report(report: DataFrame, path: str) -> None:
    """One JSON line per row, for the services that send reports on."""
    report.write.mode("errorifexists").json(path)


def resource_group_report(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Flagship report: per resource group, the third-highest 30-minute edge bandwidth
    (Gbps), edge users and tracker users at ``as_of``. Its rows are written to ``out`` for delivery."""
    t = Tables(spark, base)
    report = resource_group_report_of(t.group_members, t.prt_server_stat, t.live_tracker_stat, as_of)
    return delivered(report, write_report, out, "group-report")


def group_report_history(spark: SparkSession, base: str, first: datetime = GROUP_TICK_FIRST,
                         last: datetime = GROUP_TICK_LAST) -> DataFrame:
    """The resource group report backfilled at every half-hour tick."""
    t = Tables(spark, base)
    ticks = Ticks.between(first, last, minutes(30), GROUP_LOOKBACK)
    return group_peaks(t.group_members, t.prt_server_stat, t.live_tracker_stat, ticks)


def edge_minutes(members: DataFrame, prt: DataFrame) -> DataFrame:
    """Edge bandwidth and users per group and minute, where any member has a value."""
    firsts = minute_firsts(_edge_rows(prt), ["server_id"], _edge_values())
    groups = server_group_map(firsts, members, "prt").select("server_id", "group_name")
    return firsts.join(groups, "server_id").groupBy("group_name", "minute").agg(
        F.sum("edge_bandwidth").alias("edge_bandwidth"), F.sum("edge_users").alias("edge_users"))


def group_minute_totals_of(members_raw, prt, live, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Dense per-group minute series; minutes without a member value are null."""
    spark = prt.sparkSession
    members = member_ids(members_raw)
    window = lambda df: df.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    edge = edge_minutes(members, window(prt))
    trk_firsts = minute_firsts(window(live), ["server_id"], _tracker_values())
    trk_map = server_group_map(trk_firsts, members, "trackers").select("server_id", "group_name")
    trk = trk_firsts.join(trk_map, "server_id").groupBy("group_name", "minute").agg(
        F.sum("tracker_users").alias("tracker_users"))
    spine = group_names(members_raw).select("group_name", bucket_explode(start, end).alias("minute"))
    return spine.join(edge, ["group_name", "minute"], "left").join(trk, ["group_name", "minute"], "left").select(
        "group_name", "minute",
        F.col("edge_bandwidth").cast("long"), F.col("edge_users").cast("long"), F.col("tracker_users").cast("long"),
    )


def group_minute_totals(spark: SparkSession, base: str) -> DataFrame:
    """Dense per-group minute series of edge bandwidth, edge users and tracker users."""
    t = Tables(spark, base)
    return group_minute_totals_of(t.group_members, t.prt_server_stat, t.live_tracker_stat)


def traffic_billing(members_raw: DataFrame, prt: DataFrame, start=WINDOW_START, end=WINDOW_END,
                    interval=minutes(5), free_share: float = 0.05) -> DataFrame:
    """Per group, the mean bandwidth of each interval: the highest one after the top
    ``free_share`` of intervals is left out, the highest of all, and their mean (Gbps).
    Minutes without traffic count as 0."""
    in_window = prt.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    spine = group_names(members_raw).select("group_name", bucket_explode(start, end).alias("minute"))
    intervals = (spine.join(edge_minutes(member_ids(members_raw), in_window), ["group_name", "minute"], "left")
                 .groupBy("group_name", bucket_start(F.col("minute"), interval // timedelta(microseconds=1)).alias("interval"))
                 .agg(F.avg(F.coalesce("edge_bandwidth", F.lit(0))).alias("bandwidth")))
    free = int((end - start) // interval * free_share)
    return intervals.groupBy("group_name").agg(
        to_gbps(kth_largest(F.col("bandwidth"), free + 1)).alias("billable_gbps"),
        to_gbps(F.max("bandwidth")).alias("peak_gbps"), to_gbps(F.avg("bandwidth")).alias("mean_gbps"))


def group_traffic_billing(spark: SparkSession, base: str) -> DataFrame:
    """Billable edge bandwidth of each resource group: the 95th percentile of five-minute means."""
    t = Tables(spark, base)
    return traffic_billing(t.group_members, t.prt_server_stat)


def group_member_map_query(spark: SparkSession, base: str) -> DataFrame:
    """Which resource groups each reporting relay or tracker server belongs to."""
    t = Tables(spark, base)
    return group_member_map(t.group_members, t.prt_server_stat, t.live_tracker_stat)


def group_tick_backfill_of(minute_totals: DataFrame, start=WINDOW_START, end=WINDOW_END,
                           every=minutes(30)) -> DataFrame:
    """Half-hour group ticks over the dense minute series: for tick t the minutes in
    [t - 30 min, t); edge peaks skip empty minutes, tracker users are 0 when any minute is
    empty. The batch twin of the streaming group report, for backfills and checks."""
    step = int(every.total_seconds() * 1_000_000)
    m = F.unix_micros("minute")
    tick = F.timestamp_micros(m - F.pmod(m, F.lit(step)) + F.lit(step))
    full = int(every.total_seconds() // 60)
    agg = minute_totals.withColumn("tick", tick).groupBy("group_name", "tick").agg(
        kth_largest(F.col("edge_bandwidth"), 3).alias("_bw"), kth_largest(F.col("edge_users"), 3).alias("_eu"),
        kth_largest(F.col("tracker_users"), 3).alias("_tu"), F.count("tracker_users").alias("_tn"))
    return agg.select(
        "tick", "group_name",
        to_gbps(F.coalesce(F.col("_bw"), F.lit(0))).alias("edge_gbps"),
        F.coalesce(F.col("_eu"), F.lit(0)).cast("long").alias("edge_users"),
        F.when(F.col("_tn") < full, F.lit(0)).otherwise(F.coalesce(F.col("_tu"), F.lit(0))).cast("long").alias("tracker_users"))


def group_tick_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Resource group peaks at every half-hour tick, computed in batch."""
    return group_tick_backfill_of(group_minute_totals(spark, base))


def group_top_servers_of(members_raw: DataFrame, prt: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         top: int = 5) -> DataFrame:
    """Per resource group, the ``top`` relay servers with the highest spike-resistant peak
    (third-highest minute value over the 30-minute lookback) of edge bandwidth at ``as_of``.
    Ties go to the smaller server id. The ranking is a row_number filter, applied per
    partition before the shuffle."""
    ticks = Ticks.single(as_of, GROUP_LOOKBACK)
    firsts = tick_minute_firsts(_edge_rows(prt), ["server_id"], {"bw": F.col("send_bw_bps")}, ticks)
    per_server = firsts.groupBy("server_id").agg(
        kth_largest(F.col("bw"), 3).alias("_peak"), F.count("bw").alias("minutes"))
    mapping = server_group_map(firsts, member_ids(members_raw), "prt").select("server_id", "group_name")
    ranked = per_server.join(mapping, "server_id").withColumn("_peak", F.coalesce(F.col("_peak"), F.lit(0)))
    w = Window.partitionBy("group_name").orderBy(F.col("_peak").desc(), F.col("server_id"))
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "group_name", "rank", "server_id", to_gbps(F.col("_peak")).alias("peak_gbps"), F.col("minutes").cast("long"))


def group_top_servers(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, top: int = 5) -> DataFrame:
    """Per resource group, the relay servers that carry its highest bandwidth peaks."""
    t = Tables(spark, base)
    return group_top_servers_of(t.group_members, t.prt_server_stat, as_of, top)
