"""Streams over tables that are folders of part files, and commits that are cut short."""

import json
import os
import shutil
import tempfile
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from streamscope.plans import fleet, groups, ingest, streams
from streamscope.session import checkpoint_root
from streamscope.sources.tables import Tables
from streamscope.streaming import jobs, sources
from streamscope.streaming.alert_state import alerts
from streamscope.streaming.sources import table_stream
from tests.test_laws import same


@pytest.fixture(scope="module")
def folders(spark, sf001):
    """The small tables again, the streamed ones as folders of files in the order of time."""
    root = tempfile.mkdtemp(prefix="folders-")
    order = {"vod_server_stat": "time", "prt_server_stat": "time", "live_tracker_stat": "time",
             "status_snapshots": "polled_at", "source_listings": "fetched_at"}
    for file in os.listdir(sf001):
        name = file.removesuffix(".parquet")
        if name not in order:
            shutil.copy(f"{sf001}/{file}", root)
            continue
        rows = spark.read.parquet(f"{sf001}/{file}")
        cuts = rows.select(F.percentile_approx(F.unix_micros(order[name]), [0.4, 0.7])).first()[0]
        at = F.unix_micros(order[name])
        for part in (at <= cuts[0], (at > cuts[0]) & (at <= cuts[1]), at > cuts[1]):
            rows.where(part).coalesce(1).write.mode("append").parquet(f"{root}/{file}")
    return root


def test_streams_read_folders_one_file_at_a_time(spark, sf001, folders):
    same(jobs.stream_fleet_totals(spark, folders), fleet.fleet_minute_totals(spark, sf001))
    same(jobs.stream_group_report(spark, folders), groups.group_tick_backfill(spark, sf001))
    same(jobs.status_stream_ingest(spark, folders, files_at_once=1), ingest.ingested_points(spark, sf001))
    same(jobs.stream_dead_alerts(spark, folders), jobs.stream_dead_alerts(spark, sf001))


def in_files(source, counts, newest_first=False):
    """The tables of ``source`` again, those in ``counts`` (table: its time column and the
    number of files) in files that landed in the order of time, or in reverse."""
    root = tempfile.mkdtemp(prefix="files-")
    for file in os.listdir(source):
        column, n = counts.get(file.removesuffix(".parquet"), (None, 0))
        if not n:
            shutil.copy(f"{source}/{file}", root)
            continue
        rows = pq.read_table(f"{source}/{file}").sort_by(column)
        os.mkdir(f"{root}/{file}")
        for i in range(n):
            start, end = len(rows) * i // n, len(rows) * (i + 1) // n
            path = f"{root}/{file}/part-{i:05}.parquet"
            pq.write_table(rows.slice(start, end - start), path)
            at = 1_700_000_000 + (n - i if newest_first else i)
            os.utime(path, (at, at))
    return root


def test_group_report_waits_for_the_table_with_more_files(spark, sf001, monkeypatch):
    base = in_files(sf001, {"prt_server_stat": ("time", 10), "live_tracker_stat": ("time", 2)})
    monkeypatch.setattr(jobs, "replayed_table", lambda session, base, name, folder: table_stream(session, base, name, 1))
    same(jobs.stream_group_report(spark, base), groups.group_tick_backfill(spark, sf001))


def test_replays_follow_the_time_of_rows_not_of_files(spark, sf001, monkeypatch):
    monkeypatch.setattr(sources, "ROWS_PER_FILE", 200)
    base = in_files(sf001, {"vod_server_stat": ("time", 6), "prt_server_stat": ("time", 4)}, newest_first=True)
    same(jobs.stream_fleet_totals(spark, base), fleet.fleet_minute_totals(spark, sf001))
    same(jobs.stream_group_report(spark, base), groups.group_tick_backfill(spark, sf001))


def test_late_listings_are_reported():
    class State:
        exists, get = True, (False, datetime(2024, 6, 3, 2), 7)

        def update(self, value):
            self.get = value

    rows = pd.DataFrame({"listing_id": [6, 7, 8], "fetched_at": pd.to_datetime(["2024-06-03 01:00", "2024-06-03 02:00", "2024-06-03 03:00"]),
                         "item": [0, 0, 0], "dead": [True, True, True], "extra_tag": ["a", "b", "c"]})
    got = pd.concat(alerts(("s",), [rows], State()))
    assert got[["listing_id", "extra_tag", "late"]].values.tolist() == [[6, "a", True], [8, "c", False]]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://host:7077"

            class _jsc:
                class sc:
                    class getCheckpointDir:
                        isDefined = staticmethod(lambda: False)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)


def test_a_replay_gives_every_core_a_file(spark, sf001, monkeypatch):
    monkeypatch.setattr(sources, "ROWS_PER_FILE", 1000)
    root, sizes = tempfile.mkdtemp(prefix="replay-"), []
    rows = sources.replayed_table(spark, sf001, "vod_server_stat", f"{root}/data")
    files = len([f for f in os.listdir(f"{root}/data/landed") if f.endswith(".parquet")])
    rows.writeStream.foreachBatch(lambda batch, _: sizes.append(len(batch.inputFiles()))).option(
        "checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert files > 1 and len(sizes) == -(-files // spark.sparkContext.defaultParallelism)


def test_landed_snapshots_share_an_ingest(spark, sf001, folders, monkeypatch):
    runs = []
    monkeypatch.setattr(jobs, "ingest_snapshots", lambda *args: (runs.append(1), ingest.ingest_snapshots(*args)))
    same(jobs.status_stream_ingest(spark, folders), ingest.ingested_points(spark, sf001))
    assert len(runs) == 1


def test_replayed_files_hold_whole_minutes_in_order(spark, sf001, monkeypatch):
    monkeypatch.setattr(sources, "ROWS_PER_FILE", 500)
    root = tempfile.mkdtemp(prefix="minutes-")
    sources.replayed_table(spark, sf001, "vod_server_stat", f"{root}/data")
    files = [f"{root}/data/landed/{f}" for f in os.listdir(f"{root}/data/landed") if f.endswith(".parquet")]
    tables = [pq.read_table(f) for f in sorted(files, key=os.path.getmtime)]
    spans = [(min(t), max(t)) for t in ([x.replace(second=0, microsecond=0) for x in t["time"].to_pylist()] for t in tables)]
    assert len(spans) > 3 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert sum(map(len, tables)) == Tables(spark, sf001).vod_server_stat.count()
