"""Table order and running maxima that scale: a two-level prefix scan instead of one
global window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 20


def with_table_order(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a Parquet table with ``_pos``: (file path, row index) in file order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("f"),
                                   F.col("_metadata.row_index").alias("i")).alias("_pos"))


def running_max_before(rows: DataFrame, pos: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over all rows strictly before each row in ``pos``
    order (null for the first row).

    Rows are cut into chunks of consecutive positions; chunk maxima (a small table, one row
    per chunk) get an exclusive prefix max, and each chunk runs its own window. No task
    ever holds more than one chunk.
    """
    chunk = F.struct(F.col(f"{pos}.f").alias("f"), (F.col(f"{pos}.i") / F.lit(CHUNK_ROWS)).cast("long").alias("c"))
    keyed = rows.withColumn("_chunk", chunk)
    maxima = keyed.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    prior = maxima.withColumn(
        "_before", F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_chunk", "_before")
    w = Window.partitionBy("_chunk").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_in", F.max(value).over(w))
    # One row per chunk (rows / 2^20); Spark broadcasts it only while its measured size
    # stays under the broadcast threshold and shuffles otherwise.
    joined = within.join(prior, "_chunk")
    res = F.greatest(F.col("_in"), F.col("_before"))
    return joined.withColumn(out, res).drop("_chunk", "_in", "_before")
