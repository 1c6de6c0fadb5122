"""Queries built on other queries, re-derived in plain Python from their inputs."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamscope.defaults import minutes
from streamscope.operators.timeseries import Ticks, minute_sums, tick_minute_firsts, tick_minute_sums
from streamscope.plans import brands, edits, exports, fleet, groups, ingest, sliding, streams, trackers
from streamscope.plans.status import FIELDS, TAGS
from streamscope.sources.tables import Tables
from tests.test_laws import same

UTC = timezone.utc
AS_OF = datetime(2024, 6, 3, 2, 0, 30, tzinfo=UTC)



@pytest.fixture(params=["sf0.01", "odd"])
def sf01(request):
    """These checks also run over the odd tables (nulls, repeated rows and keys)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def third(vals):
    vals = sorted((v for v in vals if v is not None), reverse=True)
    return vals[2] if len(vals) >= 3 else None


def test_sliding_peak_from_minute_totals(spark, sf01):
    totals = fleet.fleet_minute_totals(spark, sf01).collect()
    per_fleet = defaultdict(list)
    for r in totals:
        per_fleet[r.fleet].append(r)
    exp = {}
    start = datetime(2024, 6, 3, 0, 10)
    for f, rs in per_fleet.items():
        t = start
        while t <= datetime(2024, 6, 3, 3, 0):
            win = [r for r in rs if t - timedelta(minutes=10) <= r.minute < t]
            exp[(f, t)] = (len(win), third(r.bandwidth_gbps for r in win) or 0.0, third(r.users for r in win) or 0)
            t += timedelta(minutes=2)
    got = {(r.fleet, r.tick): (r.minutes, r.bandwidth_gbps_peak, r.users_peak)
           for r in sliding.sliding_peak(spark, sf01).collect()}
    assert got == exp


def test_outbox_text_from_reports(spark, sf01):
    t = Tables(spark, sf01)
    brand = {r.brand: r for r in brands.brand_report(spark, sf01).collect()}
    listed = defaultdict(set)
    for r in t.brands.collect():
        listed[r.business_unit].add(r.brand)
    head = "SZ TIME: " + AS_OF.astimezone(ZoneInfo("Asia/Shanghai")).strftime("%Y-%m-%d %H:%M:%S") + "\n"
    exp = {}
    for unit in ("opt", "spc"):
        lines = []
        for b in sorted(listed[unit]):
            lines += [f"{b} Bandwidth: {brand[b].bandwidth_gbps:.2f} Gbps", f"{b} Users: {brand[b].users}"]
        exp[unit] = head + "\n" + "\n".join(lines)
    lines = []
    for g in sorted(groups.resource_group_report(spark, sf01).collect(), key=lambda r: r.group_name):
        lines += [f"{g.group_name} PRT Bandwidth: {g.edge_gbps:.2f} Gbps", f"{g.group_name} PRT Users: {g.edge_users}",
                  f"{g.group_name} Tracker Users: {g.tracker_users}"]
    exp["stream"] = head + "\n".join(lines)
    v = {r.metric: r.value for r in fleet.vod_report(spark, sf01).collect()}
    lines = [f"{label}: {v[m]:.2f} Gbps" if m.endswith("bandwidth") else f"{label}: {int(v[m])}" for label, m in exports.VOD_LINES]
    exp["vod"] = head + "\n".join(lines)
    got = {r.channel: json.loads(r.payload) for r in exports.report_outbox(spark, sf01).collect()}
    assert got == {c: {"msg_type": "text", "content": {"text": txt}} for c, txt in exp.items()}


def test_overview_metric_items_and_snapshot(spark, sf01):
    brand = brands.brand_report(spark, sf01).collect()
    trk = trackers.tracker_report(spark, sf01).collect()
    order = sorted(brand, key=lambda r: (r.business_unit, r.brand))
    exp = [(i + 1, "brand", r.brand, r.bandwidth_gbps, r.users) for i, r in enumerate(order)]
    exp += [(len(exp) + i + 1, "tracker", r.tracker, None, r.users) for i, r in enumerate(sorted(trk, key=lambda r: r.tracker))]
    got = sorted(tuple(r) for r in exports.live_overview_report(spark, sf01).collect())
    assert got == exp
    units = defaultdict(set)
    for r in Tables(spark, sf01).brands.collect():
        units[r.business_unit].add(r.brand)
    by_brand = {r.brand: r for r in brand}
    items = set()
    for unit, names in units.items():
        for b in names:
            k = b.replace(" ", "_")
            for d in exports.LIVE_DESTINATIONS:
                items.add((d, f"{unit}_live_info", k + ".bandwidth", by_brand[b].bandwidth_gbps))
                items.add((d, f"{unit}_live_info", k + ".users", float(by_brand[b].users)))
    assert {tuple(r) for r in exports.metric_export_brand(spark, sf01).collect()} == items
    v = {r.metric: r.value for r in fleet.vod_report(spark, sf01).collect()}
    vod_items = {(d, "MFC_Info", m.replace("_", ".", 1), v[m]) for m in v if m != "vod_tracker_users"
                 for d in exports.VOD_DESTINATIONS}
    assert {tuple(r) for r in exports.metric_export_vod(spark, sf01).collect()} == vod_items
    snap = {(r.scope, r.subject, r.metric): r.value for r in exports.peak_metric_snapshot(spark, sf01).collect()}
    assert len(snap) == 9 + 3 * len(groups.resource_group_report(spark, sf01).collect()) + 2 * len(trk)
    assert all(snap[("vod", m, m)] == val for m, val in v.items())


def _esc(v):
    return v.replace(",", "\\,").replace(" ", "\\ ").replace("=", "\\=")


def _num(v):
    text = format(v, ".10f").rstrip("0")
    return text[:-1] if text.endswith(".") else text


def test_line_protocol_from_points(spark, sf001):
    exp = []
    for p in ingest.ingested_points(spark, sf001).collect():
        tags = [f"{t}={_esc(getattr(p, t))}" for t in TAGS if getattr(p, t) != ""]
        fields = []
        for f in FIELDS:
            v = getattr(p, f)
            if v is None:
                continue
            if isinstance(v, bool):
                fields.append(f"{f}={'t' if v else 'f'}")
            elif isinstance(v, str):
                fields.append(f'{f}="' + v.replace('"', '\\"') + '"')
            else:
                fields.append(f"{f}={_num(v)}")
        ns = (p.time.replace(tzinfo=UTC) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1) * 1000
        exp.append(",".join(["stream_status"] + tags) + " " + ",".join(fields) + f" {ns}")
    got = [r.line for r in streams.line_protocol_export(spark, sf001).collect()]
    assert sorted(got) == sorted(exp)


def test_feed_health_and_drop_rates(spark, sf01):
    t = Tables(spark, sf01)
    from streamscope.plans.status import status_flatten_of

    feed_of = {r.snapshot_id: r.feed for r in t.status_snapshots.select("snapshot_id", "feed").collect()}
    feeds = defaultdict(set)
    for r in status_flatten_of(t.status_snapshots).collect():
        feeds[(r.time, r.stream_id, r.source, r.master_server_id, r.forward_server_id)].add(feed_of[r.snapshot_id])
    acc = defaultdict(lambda: [set() for _ in range(6)])
    drops = defaultdict(lambda: [0, 0.0, 0.0])
    for p in ingest.ingested_points(spark, sf01).collect():
        key = (p.time, p.stream_id, p.source, p.master_server_id, p.forward_server_id)
        for f in feeds[key]:
            a = acc[(f, p.time)]
            if p.stream_id == "null":
                continue
            a[0].add(p.stream_id)
            (a[1] if p.master_status else a[2]).add(p.stream_id)
            (a[3] if p.fwd_status else a[4]).add(p.stream_id)
            if p.master_status and not p.master_bandwidth:
                a[5].add(p.stream_id)
        if p.stream_id != "null" and p.drop_block_count is not None and p.recv_block_count is not None:
            d = drops[p.stream_id]
            d[0] += 1
            d[1] += p.drop_block_count
            d[2] += p.recv_block_count
    exp = {k: tuple(len(s) for s in v) for k, v in acc.items()}
    got = {(r.feed, r.time): (r.streams, r.master_up, r.master_down, r.fwd_up, r.fwd_down, r.no_traffic)
           for r in streams.stream_health_minutely(spark, sf01).collect()}
    assert got == exp
    got_d = {r.stream_id: (r.points, r.drops, r.received) for r in streams.stream_drop_rates(spark, sf01).collect()}
    assert got_d == {k: tuple(v) for k, v in drops.items()}


def test_dimension_lists_and_outcome_summary(spark, sf01):
    gm = pq.read_table(os.path.join(sf01, "group_members.parquet")).to_pylist()
    br = pq.read_table(os.path.join(sf01, "brands.parquet")).to_pylist()
    exp = {
        "prt": sorted(r["server_id"] for r in gm if r["group_name"] == "cobalt-east" and r["role"] == "prt" and r["server_id"] is not None),
        "trackers": sorted(r["server_id"] for r in gm if r["group_name"] == "cobalt-east" and r["role"] == "trackers"
                           and r["server_id"] is not None),
        "brands": sorted(r["brand"] for r in br if r["business_unit"] == "spc"),
    }
    exp = {k: sorted(v, key=lambda s: s.encode()) for k, v in exp.items()}
    assert {r.kind: r.items for r in edits.dimension_select(spark, sf01).collect()} == exp
    t = Tables(spark, sf01)
    who = {r.seq: r.submitted_by for r in t.change_requests.collect()}
    counts = defaultdict(int)
    for r in edits.change_outcomes(t).collect():
        counts[(who[r.seq], r.form, r.outcome)] += 1
    got = {(r.submitted_by, r.form, r.outcome): r.requests for r in edits.change_outcome_summary(spark, sf01).collect()}
    assert got == dict(counts)


def test_minute_sums_of_overlapping_windows(spark, sf001):
    """Summed up before ticks are attached, or after."""
    vod = Tables(spark, sf001).vod_server_stat
    values = {"bw": F.col("out_bw_bps"), "users": F.col("online_user_count")}
    for second, every, lookback in ((30, 2, 10), (0, 3, 10), (17, 15, 5)):
        ticks = Ticks.between(datetime(2024, 6, 3, 0, 10, second, tzinfo=timezone.utc),
                              datetime(2024, 6, 3, 1, 0, second, tzinfo=timezone.utc), minutes(every), minutes(lookback))
        after = minute_sums(tick_minute_firsts(vod, ["fleet", "server_id"], values, ticks), ["fleet"], list(values))
        # Whether a minute without any value has a row makes no difference to a peak.
        some = "bw is not null or users is not null"
        same(tick_minute_sums(vod, ["fleet"], ["server_id"], values, ticks).where(some), after.where(some))
