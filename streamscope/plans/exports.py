"""Report deliveries: the live overview, the long table of peak metrics, metric items for
the monitoring destinations and chat message payloads routed to their channels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.defaults import DEFAULT_AS_OF, REPORT_TIME_ZONE
from streamscope.plans.brands import brand_report_of
from streamscope.plans.fleet import vod_report_of
from streamscope.plans.groups import resource_group_report_of
from streamscope.plans.trackers import tracker_report_of
from streamscope.session import delivered
from streamscope.sources.tables import Tables

VOD_HOST = "MFC_Info"
VOD_DESTINATIONS = ("vod_01", "vod_02")
LIVE_DESTINATIONS = ("livetv_01", "livetv_02")
UNITS = ("opt", "spc")

# Vod report line labels, in message order, with the metric each one shows.
VOD_LINES = [
    ("PM Bandwidth", "pm_bandwidth"), ("PM Users", "pm_users"),
    ("PM Mobile Bandwidth", "pm_mobile_bandwidth"), ("PM Mobile Users", "pm_mobile_users"),
    ("VOD tracker Users", "vod_tracker_users"),
    ("MRT Bandwidth", "mrt_bandwidth"), ("MRT Users", "mrt_users"),
    ("MRT Mobile Bandwidth", "mrt_mobile_bandwidth"), ("MRT Mobile Users", "mrt_mobile_users"),
]


def live_overview_report(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Brand lines (by unit, then brand) followed by tracker lines (by tracker)."""
    t = Tables(spark, base)
    b = brand_report_of(t.brands, t.aggregated_bandwidth_users, as_of).select(
        F.lit("brand").alias("kind"), F.col("brand").alias("name"), "bandwidth_gbps", "users",
        F.lit(0).alias("_grp"), F.col("business_unit").alias("_o1"), F.col("brand").alias("_o2"))
    tr = tracker_report_of(t.trackers, t.live_tracker_stat, as_of).select(
        F.lit("tracker").alias("kind"), F.col("tracker").alias("name"),
        F.lit(None).cast("double").alias("bandwidth_gbps"), "users",
        F.lit(1).alias("_grp"), F.lit("").alias("_o1"), F.col("tracker").alias("_o2"))
    # A few dozen configured brands and trackers: one ordered window over them is fine.
    w = Window.orderBy("_grp", "_o1", "_o2")
    return b.unionByName(tr).select(F.row_number().over(w).alias("position"), "kind", "name", "bandwidth_gbps", "users")


def peak_metric_snapshot(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every named peak metric at ``as_of`` as (scope, subject, metric, value)."""
    t = Tables(spark, base)
    vod = vod_report_of(t.vod_server_stat, t.vod_tracker_stat, as_of).select(
        F.lit("vod").alias("scope"), F.col("metric").alias("subject"), "metric", "value")
    grp = resource_group_report_of(t.group_members, t.prt_server_stat, t.live_tracker_stat, as_of)
    grp_long = grp.select(F.lit("group").alias("scope"), F.col("group_name").alias("subject"), F.explode(F.array(
        F.struct(F.lit("edge_gbps").alias("metric"), F.col("edge_gbps").alias("value")),
        F.struct(F.lit("edge_users").alias("metric"), F.col("edge_users").cast("double").alias("value")),
        F.struct(F.lit("tracker_users").alias("metric"), F.col("tracker_users").cast("double").alias("value")),
    )).alias("m")).select("scope", "subject", "m.metric", "m.value")
    trk = tracker_report_of(t.trackers, t.live_tracker_stat, as_of)
    trk_long = trk.select(F.lit("tracker").alias("scope"), F.col("tracker").alias("subject"), F.explode(F.array(
        F.struct(F.lit("users").alias("metric"), F.col("users").cast("double").alias("value")),
        F.struct(F.lit("bandwidth_gbps").alias("metric"), F.col("bandwidth_gbps").alias("value")),
    )).alias("m")).select("scope", "subject", "m.metric", "m.value")
    return vod.unionByName(grp_long).unionByName(trk_long)


def _to_destinations(items: DataFrame, destinations: tuple[str, ...]) -> DataFrame:
    return items.select(F.explode(F.array(*[F.lit(d) for d in destinations])).alias("destination"), "*")


def metric_export_vod(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Eight on-demand metric items for each of the two monitoring destinations, written to
    ``out`` as one item set per destination."""
    t = Tables(spark, base)
    rep = vod_report_of(t.vod_server_stat, t.vod_tracker_stat, as_of).where(F.col("metric") != "vod_tracker_users")
    key = F.regexp_replace(F.col("metric"), r"^(pm|mrt)_", "$1.")
    items = rep.select(F.lit(VOD_HOST).alias("host"), key.alias("key"), F.col("value"))
    items = _to_destinations(items, VOD_DESTINATIONS).select("destination", "host", "key", "value")
    return delivered(items, write_metric_items, out, "metric-items")


def metric_export_brand(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF,
                        units: tuple[str, ...] = UNITS, out: str | None = None) -> DataFrame:
    """Bandwidth and users items per brand listed under each unit, for both destinations,
    written to ``out`` as one item set per destination."""
    t = Tables(spark, base)
    rep = brand_report_of(t.brands, t.aggregated_bandwidth_users, as_of).select("brand", "bandwidth_gbps", "users")
    listed = t.brands.where(F.col("business_unit").isin(*units)).select("business_unit", "brand").distinct()
    per_unit = listed.join(rep, "brand")
    name = F.replace(F.col("brand"), F.lit(" "), F.lit("_"))
    items = per_unit.select(F.concat(F.col("business_unit"), F.lit("_live_info")).alias("host"), F.explode(F.array(
        F.struct(F.concat(name, F.lit(".bandwidth")).alias("key"), F.col("bandwidth_gbps").alias("value")),
        F.struct(F.concat(name, F.lit(".users")).alias("key"), F.col("users").cast("double").alias("value")),
    )).alias("i")).select("host", "i.key", "i.value")
    items = _to_destinations(items, LIVE_DESTINATIONS).select("destination", "host", "key", "value")
    return delivered(items, write_metric_items, out, "metric-items")


def write_metric_items(items: DataFrame, path: str) -> None:
    """Write one item set per destination (a folder per destination)."""
    items.write.mode("errorifexists").partitionBy("destination").json(path)


def _gbps_text(col: Column) -> Column:
    return F.format_string("%.2f", col)


def _payload(text: Column) -> Column:
    return F.to_json(F.struct(F.lit("text").alias("msg_type"), F.struct(text.alias("text")).alias("content")))


def _joined_lines(lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """Per channel, the lines joined by newlines in order. The groups are one channel's
    report lines: a few dozen brands or groups."""
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_cols], F.col("line"))))
    return lines.groupBy("channel").agg(F.array_join(F.transform(ordered, lambda s: s["line"]), "\n").alias("body"))


def _lines(*texts: Column) -> Column:
    """Generator of (k, line) rows: the message lines of one report row, in order."""
    return F.explode(F.array(*[F.struct(F.lit(i).alias("k"), t.alias("line")) for i, t in enumerate(texts)])).alias("l")


def _text(*parts) -> Column:
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def report_outbox(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The four scheduled chat reports as message payloads, one row per channel, written to
    ``out`` by channel."""
    t = Tables(spark, base)
    header = "SZ TIME: " + _local_time(as_of) + "\n"
    brand_values = brand_report_of(t.brands, t.aggregated_bandwidth_users, as_of).select("brand", "bandwidth_gbps", "users")
    listed = t.brands.where(F.col("business_unit").isin(*UNITS)).select(
        F.col("business_unit").alias("channel"), "brand").distinct().join(brand_values, "brand")
    b, g = F.col("brand"), F.col("group_name")
    b_lines = listed.select("channel", b.alias("o"), _lines(
        _text(b, " Bandwidth: ", _gbps_text(F.col("bandwidth_gbps")), " Gbps"),
        _text(b, " Users: ", F.col("users").cast("string")),
    )).select("channel", "o", "l.k", "l.line")
    groups = resource_group_report_of(t.group_members, t.prt_server_stat, t.live_tracker_stat, as_of)
    g_lines = groups.select(F.lit("stream").alias("channel"), g.alias("o"), _lines(
        _text(g, " PRT Bandwidth: ", _gbps_text(F.col("edge_gbps")), " Gbps"),
        _text(g, " PRT Users: ", F.col("edge_users").cast("string")),
        _text(g, " Tracker Users: ", F.col("tracker_users").cast("string")),
    )).select("channel", "o", "l.k", "l.line")
    vod = vod_report_of(t.vod_server_stat, t.vod_tracker_stat, as_of)
    labels = spark.createDataFrame([(i, lbl, m) for i, (lbl, m) in enumerate(VOD_LINES)],
                                   "k int, label string, metric string")
    value_text = F.when(F.col("metric").endswith("bandwidth"), _text(_gbps_text(F.col("value")), " Gbps")).otherwise(
        F.col("value").cast("long").cast("string"))
    # Nine fixed label rows.
    v_lines = vod.join(F.broadcast(labels), "metric").select(
        F.lit("vod").alias("channel"), F.lit("").alias("o"), "k", _text(F.col("label"), ": ", value_text).alias("line"))
    bodies = _joined_lines(b_lines.unionByName(g_lines).unionByName(v_lines), ["o", "k"])
    channels = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in ("opt", "spc", "stream", "vod")])).alias("channel"))
    brand_gap = F.when(F.col("channel").isin(*UNITS), F.lit("\n")).otherwise(F.lit(""))
    full = channels.join(bodies, "channel", "left").select(
        "channel", _text(header, brand_gap, F.coalesce(F.col("body"), F.lit(""))).alias("text"))
    return delivered(full.select("channel", _payload(F.col("text")).alias("payload")), write_outbox, out, "outbox")


def _local_time(as_of: datetime) -> str:
    from zoneinfo import ZoneInfo

    return as_of.astimezone(ZoneInfo(REPORT_TIME_ZONE)).strftime("%Y-%m-%d %H:%M:%S")


def write_outbox(outbox: DataFrame, path: str) -> None:
    """Write payloads partitioned by channel, for the chat delivery step."""
    outbox.write.mode("errorifexists").partitionBy("channel").json(path)
