"""Streaming sources over landed tables, and the end marker that closes a finite replay.

In production the measurement folders receive new files continuously and event time keeps
moving, so every minute eventually closes. A replay of a finished table stops at its last
row; to close the remaining minutes a second stream carries one marker row stamped after
the data plus the delay, which moves the watermark past every data window. The marker's
own window never closes, so it never reaches the output.

Spark streams files by modification time, which says little about the times of the rows in a
finished table: tasks that write in parallel end in any order. A replay therefore streams a
copy that is written in files of whole minutes, all at once, and then orders its files by setting their
modification times. That needs a file system that keeps them, such as HDFS.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from streamscope.session import materialize
from streamscope.sources.tables import SCHEMAS, table_path

END_MARKER = "__end_of_replay__"
#: Rows in one file of a replayed table, which one core reads in a micro-batch.
ROWS_PER_FILE = 1_000_000
#: Seconds that stand for a missing time: before all others.
NO_TIME = -(1 << 40)


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one table of a folder of tables, oldest file first: the files in the folder
    ``<name>.parquet``, or the single files ``<name>*.parquet``. A micro-batch has at most ``max_files``
    files, by default all that have landed since the last one: each batch works on whatever its rows
    touch, which is everything when they are of all times, so a backlog is best taken at once."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return _files_of(spark, r, base, name)


def _files_of(spark: SparkSession, r: DataFrameReader | DataStreamReader, base: str, name: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return r.parquet(path.toString())
    return r.option("pathGlobFilter", f"{name}*.parquet").parquet(base)


def replayed_table(spark: SparkSession, base: str, name: str, folder: str, by: str = "time",
                   rows_per_file: int | None = None) -> DataFrame:
    """Stream one finished table in the order of column ``by``, one file per core in each
    micro-batch, from a copy in the new folder ``folder``. Rows of one minute share a file; rows
    without a time come first."""
    rows = _files_of(spark, spark.read.schema(SCHEMAS[name]), base, name)
    landed = f"{folder}/landed"
    # Counting the rows of each minute reads one column; ranges found by sampling read them all.
    minute = F.floor(F.coalesce(F.unix_seconds(by), F.lit(NO_TIME)) / 60).alias("_minute")
    before = F.sum("count").over(Window.orderBy("_minute")) - F.col("count")
    files = materialize(rows.groupBy(minute).count().select(
        "_minute", F.floor(before / (rows_per_file or ROWS_PER_FILE)).cast("int").alias("_file")), "replay-files")
    last = files.agg(F.max("_file")).first()[0] or 0
    rows.select("*", minute).join(F.broadcast(files), "_minute").repartitionById(last + 1, F.col("_file")).select(
        rows.columns).write.option("maxRecordsPerFile", 0).parquet(landed)
    _order_files(spark, landed)
    return spark.readStream.schema(rows.schema).option(
        "maxFilesPerTrigger", spark.sparkContext.defaultParallelism).parquet(landed)


def _order_files(spark: SparkSession, folder: str) -> None:
    """Give the part files of a folder modification times in the order of their numbers."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = sorted((f.getPath() for f in fs.listStatus(path) if f.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    now = int(time.time())
    for i, part in enumerate(parts):
        fs.setTimes(part, (now - len(parts) + i) * 1000, -1)


def marker_stream(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Stream the end-marker folder of a replay of table ``name``. It is part of the query
    from its first run (a restarted query must keep the same sources); the marker itself is
    written by ``write_end_marker`` once the last data file has landed."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.readStream.schema(SCHEMAS[name]).parquet(folder)


def write_end_marker(spark: SparkSession, name: str, folder: str, at: datetime, values: dict[str, object]) -> None:
    """Land one marker row for table ``name`` (time ``at``, given column values, the rest
    null) in ``folder``."""
    schema = SCHEMAS[name]
    cols = []
    for f in schema.fields:
        if f.name == "time":
            cols.append(F.lit(at).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(values.get(f.name)).cast(f.dataType).alias(f.name))
    spark.range(1).select(*cols).coalesce(1).write.mode("append").parquet(folder)


def run_available(df: DataFrame, out: str, checkpoint: str, mode: str = "append", fmt: str = "parquet",
                  state_partitions: int | None = None, partition_by: Sequence[str] = ()):
    """Run a streaming query over everything available now into a file sink; the sink's
    commit log plus the checkpoint make each output row land exactly once.

    ``state_partitions`` fixes the number of state partitions of a new query (a restarted
    query keeps the number it started with, whatever the setting says).
    """
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        q = (df.writeStream.format(fmt).option("path", out).option("checkpointLocation", checkpoint)
             .partitionBy(*partition_by).outputMode(mode).trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)
    q.awaitTermination()
    return q


def replay(df: DataFrame, out: str, checkpoint: str, land_marker: Callable[[], None]) -> None:
    """Read everything that is there, then land the end marker and let it close what is open.
    The marker moves the watermark, so it must not come before any of the data."""
    partitions = replay_partitions(df.sparkSession)
    run_available(df, out, checkpoint, state_partitions=partitions)
    land_marker()
    run_available(df, out, checkpoint, state_partitions=partitions)


def replay_partitions(spark: SparkSession) -> int:
    """State partitions for a replay: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def after(t: datetime, delay: timedelta) -> datetime:
    return t + delay + timedelta(minutes=2)
