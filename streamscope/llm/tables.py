"""Readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, with the columns it has."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` begins with it."""
    while any(c.lower().startswith(name.lower()) for c in docs.columns):
        name += "_"
    return name
