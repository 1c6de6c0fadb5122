"""Dead source incidents, maintenance impact and points by feed, against plain loops."""

import tempfile

import pytest
from pyspark.sql import functions as F

from streamscope.plans import incidents, ingest, status
from streamscope.sources.tables import Tables
from tests.test_laws import same


def test_a_spell_starts_anew_after_a_live_listing(spark):
    times = [(1, True, None), (2, True, "b"), (4, False, "a"), (5, True, "a")]
    states = spark.createDataFrame([("s", i, i, dead, stream) for i, dead, stream in times],
                                   "source_name string, listing_id long, at long, dead boolean, stream_id string")
    spells = incidents.dead_spells(states.withColumn("fetched_at", F.timestamp_seconds("at")).drop("at"))
    polls = spark.createDataFrame([("a", 5, True), ("a", 5, False), ("a", 6, False), ("b", 1, True)],
                                  "stream_id string, at long, up boolean").withColumn("polled_at", F.timestamp_seconds("at"))
    seconds = [F.unix_seconds(c).alias(c) for c in ("started_at", "last_dead_at", "recovered_at")]
    got = incidents.with_stream_state(spells, polls.drop("at")).select(*seconds, "listings", "stream_id", "stream_state")
    assert set(map(tuple, got.collect())) == {(1, 2, 4, 2, None, "unknown"), (5, 5, None, 1, "a", "up")}


def test_sources_are_lost_only_with_all_their_streams(spark):
    points = spark.createDataFrame([("a", "m", "null"), ("b", "m", "f"), ("c", "n", "f"), ("c", "m", "g"), ("null", "m", "f")],
                                   "stream_id string, master_server_id string, forward_server_id string")
    items = spark.createDataFrame([("x", "a"), ("x", "b"), ("x", None), ("y", "b"), ("y", "c"), ("z", "unseen"), (None, "a"), ("w", None)],
                                  "source_name string, stream_id string")
    got = {(r.role, r.server_id): (r.streams, r.lost_streams, r.lost_sources) for r in incidents.impact(points, items).collect()}
    assert got == {("master", "m"): (3, ["a", "b"], ["x"]), ("master", "n"): (1, [], []),
                   ("forward", "f"): (2, ["b"], []), ("forward", "g"): (1, [], [])}


def test_feeds_are_kept_as_if_ingested_alone(spark, sf001):
    root = tempfile.mkdtemp(prefix="feed-points-")
    snapshots = Tables(spark, sf001).status_snapshots
    first = snapshots.where("snapshot_id % 2 = 0")
    ingest.ingest_points_by_feed(spark, first, root)
    got = ingest.status_points_by_feed(spark, sf001, root)
    for feed in [r.feed for r in snapshots.select("feed").distinct().collect()]:
        alone = ingest.batch_points(snapshots.where(F.col("feed") == feed)).select(*ingest.PUBLIC_POINT_COLUMNS)
        same(got.where(F.col("feed") == feed).drop("feed"), alone)
    ingest.ingest_points_by_feed(spark, first, root)
    same(ingest.read_points_by_feed(spark, root), got)
