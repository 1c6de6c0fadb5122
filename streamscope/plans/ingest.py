"""Status ingest: landed snapshots -> quarantine, run counts and an upserted points table.

Points with equal tags and minute merge field by field; each field keeps its non-null
value from the latest poll (then the larger snapshot id, then the later element). The
winning poll of every field is stored beside it, which makes the merge order-free: the
batch job, a re-run, or a stream in micro-batches of any size end at the same table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamscope.operators.upsert import merge_with_provenance, provenance_columns
from streamscope.operators.versions import read_partitions, write_partition_versions
from streamscope.plans.status import (
    FIELDS, POINT_KEY, flatten_elements, quarantine_of_parsed, run_counts_of_parsed,
)
from streamscope.session import fresh_dir
from streamscope.sources.status import elements_of, parsed_bodies, read_snapshot_documents, snapshot_elements
from streamscope.sources.tables import Tables

_ORDER = T.StructType([
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("element", T.IntegerType()),
])


def _points_schema() -> T.StructType:
    fields = [T.StructField("time", T.TimestampType())] + [
        T.StructField(t, T.StringType()) for t in POINT_KEY[1:]
    ]
    types = {f: T.StringType() for f in FIELDS[:4]}
    types.update({f: T.BooleanType() for f in FIELDS[4:6]})
    types.update({f: T.DoubleType() for f in FIELDS[6:]})
    fields += [T.StructField(f, types[f]) for f in FIELDS]
    fields += [T.StructField(f"_src_{f}", _ORDER) for f in FIELDS]
    return T.StructType(fields)


POINTS_SCHEMA = _points_schema()
FEED_POINTS_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), *POINTS_SCHEMA])
PUBLIC_POINT_COLUMNS = POINT_KEY + FIELDS


@dataclass(frozen=True)
class IngestPaths:
    """Tables one ingest writes: points, quarantine and run counts, all versioned by hour."""

    root: str

    @property
    def points(self) -> str:
        return f"{self.root}/points"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/run_counts"


def batch_points(snapshots: DataFrame) -> DataFrame:
    """Flattened points of a batch of snapshots, each field tagged with its poll order."""
    return points_of_elements(snapshot_elements(snapshots))


def points_of_elements(elements: DataFrame) -> DataFrame:
    return merge_with_provenance(tagged_points(elements), POINT_KEY, FIELDS)


def tagged_points(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened points, not yet merged, each field tagged with its poll order. ``keep`` names
    snapshot columns to carry along."""
    flat = flatten_elements(elements, keep=("polled_at", *keep))
    order = F.struct(F.col("polled_at"), F.col("snapshot_id"), F.col("element"))
    return flat.select(*keep, *PUBLIC_POINT_COLUMNS, *provenance_columns(FIELDS, order))


HOUR = "hour"


def _hour(col: str = "time"):
    """Epoch hour number of a timestamp (independent of the session time zone)."""
    return (F.unix_micros(F.col(col)) / F.lit(3_600_000_000)).cast("long").cast("string")


def upsert_points(spark: SparkSession, points_root: str, batch: DataFrame, hours: list[str] | None = None,
                  schema: T.StructType = POINTS_SCHEMA) -> list[str]:
    """Merge provenance-tagged points into the points table, rewriting only the hours the
    batch touches (each as a new version of that hour). ``hours`` may be given when the
    caller knows them; otherwise they are read from the batch. Columns of ``schema`` that are
    neither fields nor their origins make up the key of a point."""
    if hours is None:
        # The hours of one batch: bounded by the batch's time span, a handful of values.
        hours = [r[0] for r in batch.select(_hour().alias("h")).distinct().collect()]
    if not hours:
        return []
    existing = read_partitions(spark, points_root, HOUR, schema, hours)
    key = [c for c in schema.fieldNames() if c not in FIELDS and not c.startswith("_src_")]
    merged = merge_with_provenance(existing.unionByName(batch), key, FIELDS)
    out = merged.select(*schema.fieldNames()).withColumn(HOUR, _hour())
    return write_partition_versions(out, points_root, HOUR, uuid.uuid4().hex)


def _add_rows(spark: SparkSession, root: str, rows: DataFrame, keys: list[str], hours: list[str]) -> None:
    """Add rows that the table lacks, rewriting only the poll hours that ``rows`` touch."""
    existing = read_partitions(spark, root, HOUR, rows.schema, hours)
    merged = existing.unionByName(rows).dropDuplicates(keys)
    write_partition_versions(merged.withColumn(HOUR, _hour("polled_at")), root, HOUR, uuid.uuid4().hex)


def ingest_snapshots(spark: SparkSession, snapshots: DataFrame, paths: IngestPaths) -> None:
    """Run one ingest of ``snapshots``: quarantine, run counts and the points upsert."""
    # Parse each body once; the three outputs read the parsed documents from the cache.
    parsed = parsed_bodies(snapshots.select("snapshot_id", "feed", "polled_at", "body")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        # Point time is the poll minute, so all three tables change in the hours of the polls.
        hours = [r[0] for r in parsed.select(_hour("polled_at").alias("h")).distinct().collect()]
        _add_rows(spark, paths.quarantine, quarantine_of_parsed(parsed, keep=("polled_at",)),
                  ["snapshot_id", "element", "reason"], hours)
        _add_rows(spark, paths.counts, run_counts_of_parsed(parsed), ["snapshot_id"], hours)
        upsert_points(spark, paths.points, tagged_points(elements_of(parsed)), hours)
    finally:
        parsed.unpersist()


def read_points(spark: SparkSession, points_root: str) -> DataFrame:
    """The public columns of the newest version of every hour of the points table."""
    return read_partitions(spark, points_root, HOUR, POINTS_SCHEMA).select(*PUBLIC_POINT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined bodies and elements of all ingests into ``root``."""
    schema = "polled_at timestamp, snapshot_id long, element int, reason string, raw string"
    return read_partitions(spark, root, HOUR, schema)


def status_snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every landed snapshot into an empty points table and return that table."""
    paths = IngestPaths(fresh_dir(spark, "status-ingest"))
    ingest_snapshots(spark, Tables(spark, base).status_snapshots, paths)
    return read_points(spark, paths.points)


def ingest_points_by_feed(spark: SparkSession, snapshots: DataFrame, root: str) -> None:
    """Upsert the points of ``snapshots`` into the table under ``root`` that keeps feeds apart."""
    upsert_points(spark, root, tagged_points(snapshot_elements(snapshots), keep=("feed",)), schema=FEED_POINTS_SCHEMA)


def read_points_by_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_partitions(spark, root, HOUR, FEED_POINTS_SCHEMA).select("feed", *PUBLIC_POINT_COLUMNS)


def status_points_by_feed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The stream points of each status feed apart, so that the health of a feed does not depend on
    what others report. They are kept in the table under ``root``, by default a new one."""
    root = root or fresh_dir(spark, "feed-points")
    ingest_points_by_feed(spark, Tables(spark, base).status_snapshots, root)
    return read_points_by_feed(spark, root)


def ingested_points(spark: SparkSession, base: str) -> DataFrame:
    """The points a full ingest produces, computed without writing (for the views below)."""
    return batch_points(Tables(spark, base).status_snapshots).select(*PUBLIC_POINT_COLUMNS)


def ingest_snapshot_files(spark: SparkSession, path: str, root: str) -> None:
    """Ingest landed snapshot documents (JSON lines, plain or gzip) into the tables under
    ``root``; running it again on the same files leaves the tables unchanged."""
    ingest_snapshots(spark, read_snapshot_documents(spark, path), IngestPaths(root))
