"""Explicit schemas and readers for the telemetry, configuration and edit tables.

Every table is read with a declared schema so that a bad file fails loudly instead
of silently widening a column, and so that Parquet column pruning and filter
pushdown see the exact columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()
S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "vod_server_stat": _schema(
        ("time", TS), ("fleet", S), ("server_id", S), ("env_id", S),
        ("server_brand", S), ("dev_type", S), ("out_bw_bps", L), ("online_user_count", L),
    ),
    "prt_server_stat": _schema(
        ("time", TS), ("server_id", S), ("server_brand", S), ("send_bw_bps", L), ("online_count", L),
    ),
    "live_tracker_stat": _schema(
        ("time", TS), ("server_id", S), ("bandwidth", L), ("online_count", L),
    ),
    "vod_tracker_stat": _schema(
        ("time", TS), ("server_id", S), ("env_id", S), ("online_user_count", L),
    ),
    "aggregated_bandwidth_users": _schema(
        ("time", TS), ("server_brand", S), ("bandwidth_sum", D), ("users_sum", D),
    ),
    "status_snapshots": _schema(
        ("snapshot_id", L), ("feed", S), ("polled_at", TS), ("body", S),
    ),
    "source_listings": _schema(
        ("listing_id", L), ("fetched_at", TS), ("body", S),
    ),
    "catalogue_polls": _schema(
        ("listing_id", L), ("fetched_at", TS), ("body", S),
    ),
    "brands": _schema(("business_unit", S), ("brand", S), ("release_id", S)),
    "trackers": _schema(("tracker", S), ("server_code", S)),
    "group_members": _schema(("group_name", S), ("role", S), ("server_id", S)),
    "hosts": _schema(
        ("hostid", L), ("monitor", S), ("ip", S), ("host", S), ("name", S),
        ("agent_conf", S), ("collector_conf", S),
    ),
    "change_requests": _schema(
        ("seq", L), ("submitted_at", TS), ("submitted_by", S), ("form", S),
        ("action", S), ("scope", S), ("name", S), ("value", S),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, base).prt_server_stat``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def spread_documents(df: DataFrame) -> DataFrame:
    """Spread large text documents over all cores before parsing.

    A few large documents in one small file land in one input split, so one task would
    parse them all. When the input has fewer partitions than the session's parallelism,
    it is redistributed round-robin; large inputs that already split widely are left
    alone, so no extra shuffle happens at scale.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
