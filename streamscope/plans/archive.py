"""A five-minute archive of all raw server measurements, so that raw samples can be dropped.

The archive is versioned by hour. A run first sums up each hour of the raw tables in a
fingerprint and compares it with the one that the archive was made from; only hours in which
rows landed since are condensed again and rewritten. Hours without any raw rows are left alone, so
raw samples may be dropped by whole hours once they are archived.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamscope.functions.columns import MINUTE_US, bucket_start
from streamscope.operators.versions import read_latest, read_partitions, write_next, write_partition_versions
from streamscope.session import fresh_dir, materialize
from streamscope.sources.tables import SCHEMAS, Tables

MEASUREMENTS = ("vod_server_stat", "prt_server_stat", "live_tracker_stat", "vod_tracker_stat")
TAGS = ("fleet", "server_id", "env_id", "server_brand", "dev_type")
#: Raw rows that one task condenses; it keeps them in memory.
ROWS_PER_TASK = 500_000
BUCKET_US = 5 * MINUTE_US
HOUR = "hour"
ARCHIVE = ("measurement string, fleet string, server_id string, env_id string, server_brand string, dev_type string, "
           "field string, bucket timestamp, samples long, total double, lowest long, highest long, latest long")
MARKS = "measurement string, hour string, rows long, checksum decimal(38,0)"


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(60 * MINUTE_US)).cast("string")


def condensed(rows: DataFrame, measurement: str, tasks: int) -> DataFrame:
    """Per series, numeric column and five-minute bucket: how many values, their sum, the smallest,
    largest and latest (equal times: the larger). Repeated rows count once. ``tasks`` share the work."""
    tags = [t for t in TAGS if t in rows.columns]
    fields = [f.name for f in SCHEMAS[measurement] if f.dataType == T.LongType()]
    # Equal rows have equal series and buckets, so one exchange serves both the distinct and the sums.
    near = rows.withColumn("bucket", bucket_start(F.col("time"), BUCKET_US)).repartition(tasks, *tags, "bucket")
    sums = near.distinct().groupBy(*tags, "bucket").agg(*[F.struct(
        F.lit(f).alias("field"), F.count(f).alias("samples"), F.sum(f).cast("double").alias("total"),
        F.min(f).alias("lowest"), F.max(f).alias("highest"),
        F.max_by(f, F.when(F.col(f).isNotNull(), F.struct("time", f))).alias("latest")).alias(f) for f in fields])
    named = [(F.col(t) if t in tags else F.lit(None).cast("string")).alias(t) for t in TAGS]
    return (sums.select(F.lit(measurement).alias("measurement"), *named, "bucket", F.inline(F.array(*fields)))
            .where("samples > 0").select(*[c.split()[0] for c in ARCHIVE.split(", ")]))


def _fingerprints(rows: DataFrame, measurement: str) -> DataFrame:
    """Per hour the number of rows and a checksum that does not depend on their order."""
    return rows.groupBy(F.lit(measurement).alias("measurement"), _hour(F.col("time")).alias("hour")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum"))


def archive(tables: Tables, root: str) -> list[str]:
    """Bring the archive under ``root`` up to date with the raw tables; the hours (since the epoch)
    that were written. A run that stops half-way is made good by the next one."""
    spark = tables.spark
    raw = {m: getattr(tables, m) for m in MEASUREMENTS}
    marks = materialize(reduce(DataFrame.unionByName, [_fingerprints(rows, m) for m, rows in raw.items()]), "marks")
    known = read_latest(spark, f"{root}/marks", MARKS)
    new = marks.join(known, ["measurement", "hour", "rows", "checksum"], "left_anti")
    hours = sorted(r[0] for r in new.select("hour").distinct().collect())  # one value for each changed hour
    if hours:
        counts = dict(marks.where(F.col("hour").isin(hours)).groupBy("measurement").agg(F.sum("rows")).collect())
        parts = [condensed(rows.where(_hour(F.col("time")).isin(hours)), m,
                           max(spark.sparkContext.defaultParallelism, counts.get(m, 0) // ROWS_PER_TASK))
                 for m, rows in raw.items()]
        rows = reduce(DataFrame.unionByName, parts).withColumn(HOUR, _hour(F.col("bucket")))
        write_partition_versions(rows, f"{root}/buckets", HOUR, uuid.uuid4().hex)
        kept = known.join(marks, ["measurement", "hour"], "left_anti").select(*marks.columns)
        write_next(marks.unionByName(kept), f"{root}/marks")
    return hours


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived buckets."""
    return read_partitions(spark, f"{root}/buckets", HOUR, ARCHIVE)


def measurement_archive(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Five-minute archive of all server measurements, in the folder ``root`` (a new one by default),
    where a further run corrects what late rows changed."""
    root = root or fresh_dir(spark, "archive")
    archive(Tables(spark, base), root)
    return read_archive(spark, root)
