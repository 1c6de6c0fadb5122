"""Laws the jobs must keep: streaming equals batch (also across a restart), backfills equal
single reports, brute-force equivalence, approximation bounds and plan shape."""

import os
import tempfile
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamscope.plans import audits, brands, edits, fleet, groups, ingest, status
from streamscope.plans.ingest import IngestPaths, ingest_snapshots, read_points
from streamscope.sources.tables import Tables
from streamscope.streaming import jobs
from streamscope.streaming.sources import table_stream

UTC = timezone.utc


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_fleet_totals_equal_batch(spark, sf001):
    same(jobs.stream_fleet_totals(spark, sf001), fleet.fleet_minute_totals(spark, sf001))


def _split_table(base, name, key, parts, out_dir):
    table = pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by(key)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_stream_ingest_survives_restart_and_equals_batch(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="staged-")
    files = _split_table(sf001, "status_snapshots", "snapshot_id", 3, staged)
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = IngestPaths(root + "/tables")
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    jobs.status_ingest_stream(table_stream(spark, landing, "status_snapshots", max_files=1), paths, root + "/ckpt")
    os.link(files[2], os.path.join(landing, os.path.basename(files[2])))
    jobs.status_ingest_stream(table_stream(spark, landing, "status_snapshots", max_files=1), paths, root + "/ckpt")
    same(read_points(spark, paths.points), ingest.ingested_points(spark, sf001))
    q = ingest.read_quarantine(spark, paths.quarantine)
    assert q.count() == status.status_quarantine(spark, sf001).count()


def test_ingest_rerun_leaves_points_unchanged(spark, sf001):
    paths = IngestPaths(tempfile.mkdtemp(prefix="rerun-"))
    snaps = Tables(spark, sf001).status_snapshots
    ingest_snapshots(spark, snaps, paths)
    first = read_points(spark, paths.points).cache()
    ingest_snapshots(spark, snaps, paths)
    same(read_points(spark, paths.points), first)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("tick", [datetime(2024, 6, 3, 1, 0, 30, tzinfo=UTC), datetime(2024, 6, 3, 2, 30, 30, tzinfo=UTC)])
def test_group_history_tick_equals_report(spark, folder, tick):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    hist = groups.group_report_history(spark, base).where(F.col("tick") == F.lit(tick)).drop("tick")
    same(hist, groups.resource_group_report(spark, base, as_of=tick))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("tick", [datetime(2024, 6, 3, 0, 10, 30, tzinfo=UTC), datetime(2024, 6, 3, 1, 44, 30, tzinfo=UTC)])
def test_vod_and_brand_history_ticks_equal_reports(spark, folder, tick):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    v = fleet.vod_report_history(spark, base).where(F.col("tick") == F.lit(tick)).drop("tick")
    same(v, fleet.vod_report(spark, base, as_of=tick))
    b = brands.brand_report_history(spark, base).where(F.col("tick") == F.lit(tick)).drop("tick")
    same(b, brands.brand_report(spark, base, as_of=tick).select("brand", "bandwidth_gbps", "users"))


def test_report_does_not_depend_on_row_order_or_partitions(spark, sf01):
    t = Tables(spark, sf01)
    shuffled = t.prt_server_stat.repartition(7).orderBy(F.rand(3))
    a = groups.resource_group_report_of(t.group_members, shuffled, t.live_tracker_stat.repartition(3))
    same(a, groups.resource_group_report(spark, sf01))


def test_member_changes_equal_sequential_loop(spark, sf01):
    t = Tables(spark, sf01)
    gm = t.group_members.collect()
    state = set()
    known = {r.group_name for r in gm}
    for r in gm:
        if r.server_id is not None and r.server_id.strip() and r.role in ("prt", "trackers"):
            state.add((r.group_name, r.role, r.server_id.strip()))
    reqs = sorted({tuple(r) for r in t.change_requests.where("form = 'member'").collect()}, key=lambda r: r[0])
    expected = {}
    for seq, _, _, _, action, scope, name, value in reqs:
        mid = value.strip() if value is not None else ""
        if not mid or scope not in known or name not in ("prt", "trackers") or action not in ("add", "delete"):
            expected[seq] = "invalid"
            continue
        key = (scope, name, mid)
        if action == "add":
            expected[seq] = "exists" if key in state else "added"
            state.add(key)
        else:
            expected[seq] = "deleted" if key in state else "missing"
            state.discard(key)
    out, table = edits.member_changes(t.group_members, t.change_requests)
    assert {r.seq: r.outcome for r in out.collect()} == expected
    assert {(r.group_name, r.role, r.server_id) for r in table.collect() if r.role is not None} == state


def test_components_equal_union_find(spark, sf01):
    flat = status.status_flatten(spark, sf01).select("master_server_id", "forward_server_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, f in flat:
        for v in (m, f):
            if v != "null":
                parent.setdefault(v, v)
        if m != "null" and f != "null":
            a, b = find(m), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {v: find(v) for v in parent}
    got = {r.server_id: r.component for r in
           __import__("streamscope.plans.streams", fromlist=["x"]).relay_components(spark, sf01).collect()}
    assert got == expected


def test_late_row_audit_equals_running_max(spark, sf01):
    got = {r.table_name: r for r in audits.late_row_audit(spark, sf01).collect()}
    for name in ("vod_server_stat", "aggregated_bandwidth_users"):
        times = pq.read_table(os.path.join(sf01, f"{name}.parquet"), columns=["time"]).column("time").to_pylist()
        best, late, worst, over = None, 0, 0, 0
        for t in times:
            lat = 0 if best is None or t is None else max((best - t).total_seconds(), 0)
            late += lat > 60
            over += lat > 600
            worst = max(worst, lat)
            best = t if best is None or (t is not None and t > best) else best
        r = got[name]
        assert (r.rows, r.late_rows, r.max_lateness_seconds, r.late_over_10m) == (len(times), late, int(worst), over)


def test_approximations_stay_within_bounds(spark, sf01):
    vod = Tables(spark, sf01).vod_server_stat
    exact = {(r.fleet, r.hour): r.n for r in vod.groupBy("fleet", F.date_trunc("hour", "time").alias("hour")).agg(
        F.countDistinct("server_id").alias("n")).collect()}
    for r in audits.distinct_servers_approx(spark, sf01).collect():
        assert abs(r.servers - exact[(r.fleet, r.hour)]) <= 0.05 * exact[(r.fleet, r.hour)]
    firsts = fleet.server_minute_first(spark, sf01).where("out_bw_bps is not null")
    for q in audits.server_bandwidth_quantiles(spark, sf01).collect():
        vals = sorted(r.out_bw_bps for r in firsts.where(F.col("fleet") == q.fleet).collect())
        n = len(vals)
        assert q.n == n
        for p, v in ((0.5, q.p50), (0.95, q.p95), (0.99, q.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    counts = {r.server_id: r.c for r in vod.groupBy("server_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    got = {r.server_id for r in audits.heavy_hitter_servers(spark, sf01).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= got
    assert all(counts[s] >= 0.009 * total for s in got)


def test_streamed_group_report_equals_minute_series(spark, sf001):
    minutes_df = groups.group_minute_totals(spark, sf001)
    from datetime import timedelta

    first = datetime(2024, 6, 3, 0, 30, tzinfo=UTC)
    rows = minutes_df.collect()
    series = defaultdict(list)
    for r in rows:
        series[r.group_name].append(r)
    expected = {}
    for g, rs in series.items():
        for i in range(6):
            t = first + timedelta(minutes=30 * i)
            win = [r for r in rs if t - timedelta(minutes=30) <= r.minute.replace(tzinfo=UTC) < t]

            def third(vals):
                vals = sorted((v for v in vals if v is not None), reverse=True)
                return vals[2] if len(vals) >= 3 else 0

            trk = [r.tracker_users for r in win]
            expected[(t.replace(tzinfo=None), g)] = (
                third(r.edge_bandwidth for r in win) / 2 ** 30, third(r.edge_users for r in win),
                0 if any(v is None for v in trk) or len(trk) < 30 else third(trk))
    got = {(r.tick, r.group_name): (r.edge_gbps, r.edge_users, r.tracker_users)
           for r in jobs.stream_group_report(spark, sf001).collect()}
    assert got == expected


def test_brand_top_three_is_limited_before_the_shuffle(spark, sf01):
    df = brands.brand_report(spark, sf01)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan


def test_streamed_group_report_equals_batch_backfill(spark, sf001):
    same(jobs.stream_group_report(spark, sf001), groups.group_tick_backfill(spark, sf001))


def test_fleet_totals_stream_resumes_without_double_counting(spark, sf001):
    from streamscope.defaults import WINDOW_END
    from streamscope.streaming.sources import END_MARKER, after, marker_stream, run_available, write_end_marker

    landing = tempfile.mkdtemp(prefix="vod-")
    staged = tempfile.mkdtemp(prefix="vod-staged-")
    files = _split_table(sf001, "vod_server_stat", "time", 3, staged)
    root = tempfile.mkdtemp(prefix="totals-")

    def run():
        stream = table_stream(spark, landing, "vod_server_stat", max_files=1).unionByName(
            marker_stream(spark, "vod_server_stat", root + "/end"))
        run_available(jobs.fleet_totals_stream(stream).drop("window"), root + "/out", root + "/ckpt")

    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    run()
    os.link(files[2], os.path.join(landing, os.path.basename(files[2])))
    write_end_marker(spark, "vod_server_stat", root + "/end", after(WINDOW_END, jobs.DEFAULT_DELAY),
                     {"fleet": END_MARKER, "server_id": END_MARKER, "env_id": "PROD", "server_brand": "all"})
    run()
    same(spark.read.parquet(root + "/out"), fleet.fleet_minute_totals(spark, sf001))


def test_fleet_report_filters_reach_the_scan(spark, sf01):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = fleet.vod_report(spark, sf01)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scan = [line for line in plan.splitlines() if "vod_server_stat" in line and "PushedFilters" in line]
    assert scan
    pushed = scan[0][scan[0].index("PushedFilters"):]
    for needle in ("EqualTo(env_id,PROD)", "EqualTo(server_brand,all)", "GreaterThanOrEqual(time", "LessThanOrEqual(time"):
        assert needle in pushed, needle
    assert "ReadSchema: struct<time:timestamp,fleet:string,server_id:string,env_id:string,server_brand:string,dev_type:string" in scan[0]
