"""Runs ("islands") of consecutive buckets per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def islands(rows: DataFrame, keys: list[str], time_col: str, step_us: int) -> DataFrame:
    """Maximal runs of consecutive buckets (``step_us`` apart) per key.

    Bucket index minus its rank within the key is constant along a run. The window only
    orders one key's buckets; the keys here are bounded by the report window's buckets.
    Output: keys, ``run_start``, ``run_end``, ``length``.
    """
    idx = (F.unix_micros(F.col(time_col)) / F.lit(step_us)).cast("long")
    w = Window.partitionBy(*keys).orderBy(time_col)
    ranked = rows.select(*keys, time_col, (idx - F.row_number().over(w)).alias("_grp"))
    return ranked.groupBy(*keys, "_grp").agg(
        F.min(time_col).alias("run_start"), F.max(time_col).alias("run_end"), F.count(F.lit(1)).alias("length")
    ).drop("_grp")
