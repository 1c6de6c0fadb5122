"""Reports that follow streams, against backfills over all rows."""

import random
import tempfile
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from streamscope.functions.columns import first_value
from streamscope.plans import groups, sliding
from streamscope.sources.tables import SCHEMAS, Tables
from streamscope.streaming import live_reports as live
from tests.test_laws import same
from tests.test_streams_of_folders import in_files

START = datetime(2024, 6, 3, tzinfo=timezone.utc)


def test_streams_end_at_the_backfill(spark, sf001):
    same(live.group_report_stream_ticks(spark, sf001), groups.group_report_history(spark, sf001))
    same(live.sliding_peak_continuous(spark, sf001), sliding.sliding_peak(spark, sf001))


def test_any_split_and_lateness_gives_the_same_report(spark, sf001):
    """Files arrive newest first, so most rows are late by hours."""
    base = in_files(sf001, {"prt_server_stat": ("time", 5), "live_tracker_stat": ("time", 2)}, newest_first=True)
    same(live.group_report_stream_ticks(spark, base, files_at_once=1), groups.group_report_history(spark, sf001))


def test_a_stopped_stream_goes_on(spark, sf001, monkeypatch):
    base = in_files(sf001, {"prt_server_stat": ("time", 3), "live_tracker_stat": ("time", 3)})
    tables, root = Tables(spark, sf001), tempfile.mkdtemp(prefix="stop-")
    report = live.live_group_report(f"{root}/report", tables.group_members)
    publish, calls = live.LiveReport._publish, []

    def stops(self, *args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped between samples and figures")
        publish(self, *args)

    monkeypatch.setattr(live.LiveReport, "_publish", stops)
    rows = lambda: live.group_samples(*[live.table_stream(spark, base, t, 1) for t in ("prt_server_stat", "live_tracker_stat")])
    with pytest.raises(Exception, match="stopped"):
        live.follow(rows(), report, f"{root}/checkpoint")
    live.follow(rows(), report, f"{root}/checkpoint")
    report.close(spark)
    same(report.published(spark), groups.group_report_history(spark, sf001))


def test_ticks_without_rows(spark):
    """A silence longer than the lookback, and a fleet that starts late."""
    r = random.Random(1)
    rows = [(START + timedelta(seconds=s), fleet, f"{fleet}-{s % 3}", "PROD", "all", None, r.randrange(10**9), r.randrange(99))
            for fleet, spans in (("pm", [(0, 1500), (6000, 9000)]), ("mrt", [(7000, 7300)]))
            for a, b in spans for s in range(a, b, 20)]
    vod = spark.createDataFrame(rows, SCHEMAS["vod_server_stat"])
    base = tempfile.mkdtemp(prefix="gap-")
    for i in range(3):
        vod.where(F.pmod(F.second("time"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(f"{base}/vod_server_stat.parquet")
    got = live.sliding_peak_continuous(spark, base, files_at_once=1)
    same(got, sliding.sliding_peak(spark, base))
    assert got.where("minutes = 0").count() > 30


def test_landed_files_share_a_batch(spark, sf001, monkeypatch):
    base = in_files(sf001, {"prt_server_stat": ("time", 5), "live_tracker_stat": ("time", 5)})
    add, batches = live.LiveReport.add, []
    monkeypatch.setattr(live.LiveReport, "add", lambda self, batch: (batches.append(1), add(self, batch)))
    same(live.group_report_stream_ticks(spark, base), groups.group_report_history(spark, sf001))
    assert len(batches) == 1


def test_late_rows_compute_only_the_ticks_they_reach(spark, sf001):
    vod = live.fleet_samples(Tables(spark, sf001).vod_server_stat)
    report, computed = live.live_sliding_peak(tempfile.mkdtemp(prefix="late-")), []
    report = replace(report, figures=lambda rows, ticks: (computed.append(ticks.count), live_figures(rows, ticks))[1])
    live_figures = live.live_sliding_peak(report.root).figures
    late = F.col("time").between(F.lit(START + timedelta(minutes=61)), F.lit(START + timedelta(minutes=62)))
    report.add(vod.where(~late))
    report.close(spark)
    computed.clear()
    report.add(vod.where(late))
    # Besides these, the figures of all ticks are looked at for their columns, without rows.
    assert min(computed) <= 6
    same(live.every_fleet(report.published(spark), report.ticks), sliding.sliding_peak(spark, sf001))


def test_first_samples_are_found_by_hashing_and_once(spark, sf001):
    vod = live.fleet_samples(Tables(spark, sf001).vod_server_stat)
    report = live.live_sliding_peak(tempfile.mkdtemp(prefix="plan-"))
    for df in (live.earliest_samples(vod, 0), report.figures(vod, report.ticks)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan
        assert plan.count("partial_min(") == 2  # bandwidth and users


def test_first_values_of_any_size(spark):
    """Made-up samples with the largest and smallest numbers, and several at one time."""
    values = [None, 0, -1, 1, 2**63 - 1, -2**63, 2**40]
    r = random.Random(2)
    rows = [(START + timedelta(microseconds=r.choice([0, 1, 59_999_999])), "vod", "pm", f"s{r.randrange(40)}", r.choice(values), r.choice(values))
            for _ in range(300)]
    firsts = {}
    for time, _, _, server, *found in rows:
        for name, v in zip(("bw", "users"), found):
            if v is not None:
                firsts[server, name] = min(firsts.get((server, name), (time, -v)), (time, -v))
    samples = spark.createDataFrame(rows, live.SAMPLES)
    got = samples.groupBy("server_id").agg(*[first_value(F.col(n), F.col("time")).alias(n) for n in ("bw", "users")]).collect()
    assert {(g.server_id, n): g[n] for g in got for n in ("bw", "users") if g[n] is not None} == {k: -v[1] for k, v in firsts.items()}
    reduced = live.earliest_samples(samples, 0)
    assert reduced.count() < len(rows)
    again = reduced.groupBy("server_id").agg(*[first_value(F.col(n), F.col("time")).alias(n) for n in ("bw", "users")])
    assert sorted(again.collect()) == sorted(got)


def test_first_values_around_the_largest_that_share_a_long_with_the_time(spark):
    """Made-up samples; many servers have both kinds of values, also at one time."""
    r = random.Random(3)
    for bucket in (timedelta(minutes=1), timedelta(hours=1)):
        us = bucket // timedelta(microseconds=1)
        edge = 1 << 63 - us.bit_length()
        rows = [(START + timedelta(microseconds=r.choice([0, us // 2, us - 1])), f"s{r.randrange(60)}",
                 r.choice([edge - 1, edge, edge + 1, -edge, -edge - 1, 5, None])) for _ in range(250)]
        first = {}
        for time, server, v in rows:
            if v is not None:
                first[server] = min(first.get(server, (time, -v)), (time, -v))
        got = spark.createDataFrame(rows, "time timestamp, server string, v long").groupBy("server").agg(
            first_value(F.col("v"), F.col("time"), us).alias("v")).where("v is not null").collect()
        assert {g.server: g.v for g in got} == {k: -v[1] for k, v in first.items()}


def test_servers_are_reduced_again_only_where_batches_meet(spark, sf001):
    vod = live.fleet_samples(Tables(spark, sf001).vod_server_stat)
    report = live.live_sliding_peak(tempfile.mkdtemp(prefix="once-"))
    plan = lambda: report._computed(spark, report.ticks)._jdf.queryExecution().executedPlan().toString()
    some = F.col("server_id").endswith("1") | (F.second("time") > 30)
    report.add(vod.where(some))
    assert "server_id" not in plan()
    report.add(vod.where(~some))  # earlier samples of the same servers and minutes
    assert "server_id" in plan()
    report.close(spark)
    same(live.every_fleet(report.published(spark), report.ticks), sliding.sliding_peak(spark, sf001))
