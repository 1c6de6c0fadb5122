"""The measurement archive, collector settings and outage causes, against plain loops."""

import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from streamscope.plans import archive, collectors, edits, groups, streams
from streamscope.sources.tables import SCHEMAS, Tables
from tests.test_laws import same

START = datetime(2024, 6, 3, tzinfo=timezone.utc)


# -- archive -------------------------------------------------------------------------


def plain_archive(tables):
    out = []
    for name in archive.MEASUREMENTS:
        columns = SCHEMAS[name].fieldNames()
        fields = [f.name for f in SCHEMAS[name] if f.dataType.typeName() == "long"]
        values = defaultdict(list)
        for row in {tuple(r) for r in getattr(tables, name).collect()}:
            row = dict(zip(columns, row))
            bucket = row["time"].replace(minute=row["time"].minute // 5 * 5, second=0, microsecond=0)
            for field in fields:
                if row[field] is not None:
                    values[(name, *[row.get(t) for t in archive.TAGS], field, bucket)].append((row["time"], row[field]))
        for key, said in values.items():
            numbers = [v for _, v in said]
            out.append((*key, len(said), float(sum(numbers)), min(numbers), max(numbers), max(said)[1]))
    return out


def test_archive_equals_a_plain_loop(spark, sf001):
    got = [tuple(r) for r in archive.measurement_archive(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(plain_archive(Tables(spark, sf001)), key=str)


# -- collectors ----------------------------------------------------------------------


def test_lines_are_replaced_literally(spark):
    # Made-up configuration and login.
    text = ('urls = ["old"]\r\n\t urls = x\n #urls = y\nURLS = z\ndatabase = "a"\n    username = b\n'
            '\tpassword = "old"\npassword = unquoted\n  password = "\r\nlast $1 \\ line')
    store = spark.createDataFrame([("m", "[$1 & | \\]", "d$0", "u\\1", None)],
                                  "monitor string, urls string, database string, username string, password string")
    configs = spark.createDataFrame([(1, "m", "h", text), (2, "n", "i", "urls = a"), (3, "n", "j", None), (4, "n", "k", "")],
                                    "hostid long, monitor string, host string, collector_conf string")
    got = {r.hostid: r.collector_conf for r in collectors.collector_rollout(configs, store).collect()}
    assert got == {
        1: ('  urls = [$1 & | \\]\r\n  urls = [$1 & | \\]\n #urls = y\nURLS = z\n  database = "d$0"\n  username = "u\\1"\n'
            '\tpassword = "pw-m"\npassword = unquoted\n  password = "pw-m"\r\nlast $1 \\ line'),
        2: '  urls = ["http://tsdb-n.example.invalid:8086"]', 4: ""}


def test_rollout_covers_all_renamed_hosts(spark, sf01):
    out = tempfile.mkdtemp(prefix="collectors-") + "/out"
    got = {(r.monitor, r.hostid): r for r in collectors.collector_config_rollout(spark, sf01, out=out).collect()}
    for row in edits.agent_config_rewrite(spark, sf01).collect():
        if row.collector_conf is None:
            assert (row.monitor, row.hostid) not in got
            continue
        want = []
        for line in row.collector_conf.split("\n"):
            bare = line.lstrip()
            space, end = line[:len(line) - len(bare)], "\r" * line.endswith("\r")
            if bare.startswith("urls = "):
                line = f'  urls = ["http://tsdb-{row.monitor}.example.invalid:8086"]{end}'
            elif bare.startswith("database = "):
                line = f'  database = "edge"{end}'
            elif bare.startswith("username = "):
                line = f'  username = "writer"{end}'
            elif bare.startswith('password = "'):
                line = f'{space}password = "pw-{row.monitor}"{end}'
            want.append(line)
        assert got.pop((row.monitor, row.hostid)).collector_conf == "\n".join(want)
    assert not got
    assert spark.read.json(out).count() == collectors.collector_config_rollout(spark, sf01).count() > 0


# -- outage causes -------------------------------------------------------------------


def plain_causes(points, outages):
    points = [p for p in points if p.stream_id != "null"]
    up = {(p.stream_id, p.time) for p in points if p.master_status}
    on = defaultdict(set)
    for p in points:
        if p.master_server_id != "null":
            on[p.master_server_id].add((p.stream_id, p.time))
    out = []
    for o in outages:
        inside = lambda t: o.start_minute <= t <= o.end_minute
        for master, seen in on.items():
            if not any(s == o.stream_id and inside(t) for s, t in seen):
                continue
            peers = {s for s, t in seen if inside(t) and s != o.stream_id}
            down = {s for s, t in seen if inside(t) and s != o.stream_id and (s, t) not in up}
            cause = "unknown" if not peers else "server" if 2 * len(down) > len(peers) else "stream"
            out.append((o.stream_id, o.start_minute, o.end_minute, master, len(peers), len(down), cause))
    return sorted(out)


def test_causes_equal_a_plain_loop(spark, sf001):
    r = random.Random(3)
    rows = []
    for minute in sorted(r.sample(range(400), 150)):  # over several hours, with silences
        for s in range(14):
            if r.random() < 0.7:
                master = r.choice(["m1", "m2", "m3" if s < 3 else "m1", "null"])
                status = r.choice([True, False, None]) if minute % 60 > 20 else s % 5 == 0
                rows.append((START + timedelta(minutes=minute), r.choice([f"s{s}", f"s{s}", "null"]), master, status))
    made_up = spark.createDataFrame(rows, "time timestamp, stream_id string, master_server_id string, master_status boolean")
    for points in (made_up, streams._points(Tables(spark, sf001)).cache()):
        want = plain_causes(points.collect(), streams.outage_intervals(points).collect())
        assert sorted(map(tuple, streams.outage_causes(points).collect())) == want
        assert want
    assert {c[-1] for c in plain_causes(made_up.collect(), streams.outage_intervals(made_up).collect())} >= {"server", "stream"}
    same(streams.stream_outage_causes(spark, sf001), streams.outage_causes(streams._points(Tables(spark, sf001))))


def test_the_group_report_is_delivered(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-") + "/out"
    report = groups.resource_group_report(spark, sf001, out=out)
    same(spark.read.schema(report.schema).json(out), report)


def test_more_raw_rows_are_condensed_by_more_tasks(spark, sf001, monkeypatch):
    condensed, tasks = archive.condensed, {}
    monkeypatch.setattr(archive, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(archive, "condensed", lambda rows, name, n: (tasks.update({name: n}), condensed(rows, name, n))[1])
    archive.measurement_archive(spark, sf001)
    rows = Tables(spark, sf001).vod_server_stat.count()
    assert tasks["vod_server_stat"] == rows // 100 > spark.sparkContext.defaultParallelism
