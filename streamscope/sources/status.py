"""Stream-status snapshots: landed JSON documents parsed as VARIANT and exploded per element.

VARIANT keeps what a typed schema would lose: a key that is missing reads as SQL null,
while a key holding JSON null reads as a variant null, and a bandwidth can be a number,
a numeric string or null. ``try_parse_json`` turns truncated bodies into null instead of
failing the job, so they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamscope.functions.columns import variant_array
from streamscope.sources.tables import SCHEMAS, spread_documents

# Landed documents: one JSON object per line with the poll's metadata and its raw body.
SNAPSHOT_DOCUMENT_SCHEMA = SCHEMAS["status_snapshots"]


def read_snapshot_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read landed snapshot documents (JSON lines, plain or gzip) with an explicit schema."""
    return spark.read.schema(SNAPSHOT_DOCUMENT_SCHEMA).option("mode", "PERMISSIVE").json(path)


def parsed_bodies(snapshots: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body, null when not JSON) and ``data`` (its data array as a
    variant, null when missing or not an array)."""
    doc = F.try_parse_json(F.col("body"))
    return spread_documents(snapshots).withColumn("doc", doc).withColumn(
        "data", variant_array(F.variant_get(F.col("doc"), "$.data", "variant")))


def snapshot_elements(snapshots: DataFrame) -> DataFrame:
    """One row per data[] element: snapshot columns, ``element`` (0-based) and ``el``."""
    return elements_of(parsed_bodies(snapshots))


def elements_of(parsed: DataFrame) -> DataFrame:
    """Elements of already parsed snapshots (see ``parsed_bodies``), exploded in place
    with ``variant_explode`` so no element is copied into an intermediate array."""
    spark = parsed.sparkSession
    exploded = parsed.lateralJoin(spark.tvf.variant_explode(F.col("data").outer()))
    return exploded.select("snapshot_id", "feed", "polled_at", F.col("pos").cast(T.IntegerType()).alias("element"),
                           F.col("value").alias("el"))


def elements_outer(parsed: DataFrame) -> DataFrame:
    """Like ``elements_of`` but keeps one row (element null) for snapshots without
    elements; ``bad_body`` marks those whose body is unreadable or lacks a data array.

    ``bad_body`` reads both the generator output and ``data``, so the optimizer cannot push
    it below the explode and re-parse the body inside the predicate.
    """
    spark = parsed.sparkSession
    exploded = parsed.lateralJoin(spark.tvf.variant_explode_outer(F.col("data").outer()))
    bad = F.coalesce(F.col("pos"), F.when(F.col("data").isNull(), F.lit(-1))) == -1
    return exploded.select(
        "snapshot_id", "feed", "polled_at", "body", F.col("pos").cast(T.IntegerType()).alias("element"),
        F.col("value").alias("el"), F.coalesce(bad, F.lit(False)).alias("bad_body"))
