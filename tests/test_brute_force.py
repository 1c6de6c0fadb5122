"""Jobs compared with plain-Python re-computations over collected rows of the small tables."""

import json
import os
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from streamscope.plans import edits, ingest, status, streams
from streamscope.sources.tables import Tables



@pytest.fixture(params=["sf0.01", "odd"])
def sf01(request):
    """These checks also run over the odd tables (nulls, repeated rows and keys)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def requests(base, form):
    seen = {}
    for r in rows(base, "change_requests"):
        if r["form"] == form:
            seen[tuple(sorted(r.items(), key=lambda kv: kv[0]))] = r
    return sorted(seen.values(), key=lambda r: r["seq"])


def blank(v):
    return v is None or v.strip() == ""


def run_keyed(reqs, initial: dict, key_of, valid_of, payload_of):
    state = dict(initial)
    out = {}
    for r in reqs:
        if not valid_of(r) or r["action"] not in ("add", "delete"):
            out[r["seq"]] = "invalid"
            continue
        k = key_of(r)
        if r["action"] == "add":
            if k in state:
                out[r["seq"]] = "exists"
            else:
                out[r["seq"]] = "added"
                state[k] = payload_of(r)
        else:
            out[r["seq"]] = "deleted" if k in state else "missing"
            state.pop(k, None)
    return out, state


def test_brand_changes(spark, sf01):
    initial = {(b["business_unit"], b["brand"]): b["release_id"] for b in rows(sf01, "brands")}
    exp, state = run_keyed(
        requests(sf01, "brand"), initial, lambda r: (r["scope"], r["name"]),
        lambda r: not blank(r["scope"]) and not blank(r["name"]) and not blank(r["value"]) and r["scope"] in ("opt", "spc"),
        lambda r: r["value"])
    t = Tables(spark, sf01)
    out, table = edits.brand_changes(t.brands, t.change_requests)
    assert {r.seq: r.outcome for r in out.collect()} == exp
    assert {(r.business_unit, r.brand): r.release_id for r in table.collect()} == state


def test_tracker_changes(spark, sf01):
    initial = {t["tracker"]: t["server_code"] for t in rows(sf01, "trackers")}
    exp, state = run_keyed(requests(sf01, "tracker"), initial, lambda r: r["name"],
                           lambda r: not blank(r["name"]) and not blank(r["value"]), lambda r: r["value"])
    t = Tables(spark, sf01)
    out, table = edits.tracker_changes(t.trackers, t.change_requests)
    assert {r.seq: r.outcome for r in out.collect()} == exp
    assert {r.tracker: r.server_code for r in table.collect()} == state


def test_group_changes(spark, sf01):
    gm = rows(sf01, "group_members")
    members = defaultdict(list)
    for r in gm:
        members[r["group_name"]].append((r["role"], r["server_id"]))
    initial = {g: list(v) for g, v in members.items()}
    exp, state = run_keyed(requests(sf01, "group"), initial, lambda r: r["scope"], lambda r: not blank(r["scope"]),
                           lambda r: [(None, None)])
    t = Tables(spark, sf01)
    out, table = edits.group_changes(t.group_members, t.change_requests)
    assert {r.seq: r.outcome for r in out.collect()} == exp
    got = defaultdict(list)
    for r in table.collect():
        got[r.group_name].append((r.role, r.server_id))
    key = lambda x: (x[0] or "", x[1] or "")
    assert {g: sorted(v, key=key) for g, v in got.items()} == {g: sorted(v, key=key) for g, v in state.items()}


def test_host_renames_and_deletes(spark, sf01):
    hosts = rows(sf01, "hosts")
    reqs = requests(sf01, "hostname")
    first = {}
    for h in sorted(hosts, key=lambda h: h["hostid"]):
        first.setdefault((h["monitor"], h["ip"]), h["hostid"])
    renamed = {}
    for r in reqs:
        parts = (r["value"] or "").split(",")
        if len(parts) != 2:
            continue
        hid = first.get((r["scope"], parts[0].strip()))
        if hid is not None:
            renamed[(r["scope"], hid)] = parts[1].strip()
    t = Tables(spark, sf01)
    got = {(r.monitor, r.hostid): (r.host, r.name) for r in edits.renamed_hosts(t.hosts, t.change_requests).collect()}
    for h in hosts:
        k = (h["monitor"], h["hostid"])
        want = (renamed[k], renamed[k]) if k in renamed else (h["host"], h["name"])
        assert got[k] == want
    inventory = sorted(hosts, key=lambda h: h["hostid"])
    exp = {}
    for r in requests(sf01, "host_delete"):
        ip = (r["value"] or "").strip()
        if not ip:
            continue
        hit = next((h for h in inventory if h["monitor"] == r["scope"] and h["ip"] == ip), None)
        if hit:
            inventory.remove(hit)
        exp[r["seq"]] = (hit["hostid"] if hit else None, "deleted" if hit else "missing")
    out, left = edits.host_deletions(t.hosts, t.change_requests)
    assert {r.seq: (r.hostid, r.outcome) for r in out.collect()} == exp
    assert sorted(r.hostid for r in left.collect()) == sorted(h["hostid"] for h in inventory)


def _bw(item):
    if "bw" not in item or item["bw"] is None:
        return 0.0
    v = item["bw"]
    if isinstance(v, dict):
        if "parsedValue" not in v:
            return 0.0
        p = v["parsedValue"]
        if p is None:
            return None
        return float(p) if isinstance(p, (int, float)) else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    return 0.0


def test_outage_intervals(spark, sf01):
    pts = ingest.ingested_points(spark, sf01).select("stream_id", "time", "master_status").collect()
    up = defaultdict(dict)
    for p in pts:
        if p.stream_id == "null":
            continue
        up[p.stream_id][p.time] = up[p.stream_id].get(p.time, False) or p.master_status
    exp = set()
    for s, minutes in up.items():
        run = []
        prev = None
        for t in sorted(minutes):
            broken = prev is not None and t - prev > timedelta(minutes=5)
            if minutes[t] or broken:
                if run:
                    exp.add((s, run[0], run[-1], len(run)))
                run = []
            if not minutes[t]:
                run.append(t)
            prev = t
        if run:
            exp.add((s, run[0], run[-1], len(run)))
    got = {(r.stream_id, r.start_minute, r.end_minute, r.minutes) for r in streams.stream_outage_intervals(spark, sf01).collect()}
    assert got == exp


def _tag(v):
    return v if isinstance(v, str) and v.strip() else ("null" if not isinstance(v, (int, float)) or isinstance(v, bool) else str(v))


def test_presence_flatten(spark, sf01):
    exp = {}
    for r in rows(sf01, "status_snapshots"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, list):
            continue
        for i, el in enumerate(data):
            if not (isinstance(el, dict) and isinstance(el.get("streamResponse"), dict) and isinstance(el.get("streamStatus"), dict)):
                continue
            sr, ss = el["streamResponse"], el["streamStatus"]
            m = ss.get("masterStreamStatus")
            pres = [isinstance(ss.get(k), dict) and len(ss[k]) > 0
                    for k in ("masterStreamStatus", "transcodeStreamStatus", "channelReceiverStreamStatus")]
            if not pres[0] or "bw" not in m:
                bw = 0.0
            elif isinstance(m["bw"], (int, float)) and not isinstance(m["bw"], bool):
                bw = float(m["bw"])
            else:
                bw = None
            ms = (sr.get("masterServer") or {}).get("serverId") if isinstance(sr.get("masterServer"), dict) else None
            fs = (sr.get("forwardServer") or {}).get("serverId") if isinstance(sr.get("forwardServer"), dict) else None
            exp[(r["snapshot_id"], i)] = (_tag(sr.get("streamId")), _tag(sr.get("source")), _tag(sr.get("signalType")),
                                          *pres, bw, _tag(ms), _tag(fs))
    got = {(r.snapshot_id, r.element): (r.stream_id, r.source, r.signal_type, r.master_present, r.transcode_present,
                                        r.receiver_present, r.bandwidth, r.master_server_id, r.forward_server_id)
           for r in status.status_flatten_presence(spark, sf01).collect()}
    assert got == exp


def test_ingest_merge_rule(spark, sf01):
    from streamscope.plans.status import FIELDS, POINT_KEY

    t = Tables(spark, sf01)
    polled = {r.snapshot_id: r.polled_at for r in t.status_snapshots.select("snapshot_id", "polled_at").collect()}
    best = {}
    for r in status.status_flatten(spark, sf01).collect():
        key = tuple(getattr(r, k) for k in POINT_KEY)
        order = (polled[r.snapshot_id], r.snapshot_id, r.element)
        cur = best.setdefault(key, {})
        for f in FIELDS:
            v = getattr(r, f)
            if v is not None and (f not in cur or order > cur[f][0]):
                cur[f] = (order, v)
    exp = {k: tuple(v[f][1] if f in v else None for f in FIELDS) for k, v in best.items()}
    got = {tuple(getattr(r, k) for k in POINT_KEY): tuple(getattr(r, f) for f in FIELDS)
           for r in ingest.status_snapshot_ingest(spark, sf01).collect()}
    assert got == exp


def test_agent_config_rewrite_matches_line_edits(spark, sf01):
    import re

    t = Tables(spark, sf01)
    before = {(r.monitor, r.hostid): r for r in t.hosts.collect()}
    got = edits.agent_config_rewrite(spark, sf01).collect()
    assert got
    for r in got:
        old = before[(r.monitor, r.hostid)]
        server = r.monitor + ".example.invalid"

        def agent(text):
            if text is None:
                return None
            out = []
            for line in re.split(r"(?<=\n)", text):
                body = line.rstrip("\r\n")
                end = line[len(body):]
                if body.startswith("Hostname="):
                    body = "Hostname=" + r.host
                elif body.startswith("ServerActive="):
                    body = "ServerActive=" + server
                elif body.startswith("Server="):
                    body = "Server=" + server
                out.append(body + end)
            return "".join(out)

        def collector(text):
            if text is None:
                return None
            out = []
            for line in re.split(r"(?<=\n)", text):
                body = line.rstrip("\r\n")
                end = line[len(body):]
                if body.lstrip(" ").startswith("hostname = "):
                    body = f'  hostname = "{r.host}"'
                out.append(body + end)
            return "".join(out)

        assert r.host != old.host
        assert r.agent_conf == agent(old.agent_conf)
        assert r.collector_conf == collector(old.collector_conf)


def test_server_silences_equal_minute_scan(spark, sf01):
    from datetime import datetime

    from streamscope.plans import audits

    start = datetime(2024, 6, 3, 0, 0)
    minutes = [start + timedelta(minutes=i) for i in range(180)]
    seen = defaultdict(set)
    for r in rows(sf01, "vod_server_stat"):
        t = r["time"].replace(tzinfo=None)
        if start <= t < start + timedelta(minutes=180):
            seen[(r["fleet"], r["server_id"])].add(t.replace(second=0, microsecond=0))
    exp = set()
    for key, present in seen.items():
        run = []
        for m in minutes + [None]:
            if m is not None and m not in present:
                run.append(m)
                continue
            if run:
                exp.add((*key, run[0], run[-1], len(run)))
            run = []
    got = {(r.fleet, r.server_id, r.silent_from, r.silent_to, r.minutes) for r in audits.server_silences(spark, sf01).collect()}
    assert got == exp


def test_group_top_servers(spark, sf01):
    from datetime import datetime

    from streamscope.plans import groups

    as_of = datetime(2024, 6, 3, 2, 0, 30)
    lo = as_of - timedelta(minutes=30)
    members = defaultdict(set)
    for r in rows(sf01, "group_members"):
        if r["role"] == "prt" and r["server_id"] is not None and r["server_id"].strip():
            members[r["group_name"]].add(r["server_id"].strip())
    firsts = {}
    for r in rows(sf01, "prt_server_stat"):
        t = r["time"].replace(tzinfo=None)
        if r["server_brand"] != "all" or not (lo <= t <= as_of) or r["send_bw_bps"] is None:
            continue
        key = (r["server_id"], t.replace(second=0, microsecond=0))
        cand = (t, -r["send_bw_bps"])
        if key not in firsts or cand < firsts[key][0]:
            firsts[key] = (cand, r["send_bw_bps"])
    per_server = defaultdict(list)
    for (sid, _), (_, v) in firsts.items():
        per_server[sid].append(v)
    peak = {s: (sorted(v, reverse=True)[2] if len(v) >= 3 else 0, len(v)) for s, v in per_server.items()}
    exp = set()
    for g, ids in members.items():
        cands = sorted((s for s in peak if any(m in s for m in ids)), key=lambda s: (-peak[s][0], s))[:5]
        for i, s in enumerate(cands):
            exp.add((g, i + 1, s, peak[s][0] / 2 ** 30, peak[s][1]))
    got = {tuple(r) for r in groups.group_top_servers(spark, sf01).collect()}
    assert got == exp
