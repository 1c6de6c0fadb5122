"""Tag filters as the measurements use them: exact tag values and unanchored,
case-sensitive substrings (a null tag never matches)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_condition(equals: dict[str, str] | None = None, contains_any: dict[str, list[str]] | None = None) -> Column:
    """The tag test as a non-null boolean column (false for null tags), for use as a value."""
    cond = F.lit(True)
    for col, value in (equals or {}).items():
        cond = cond & F.coalesce(F.col(col) == value, F.lit(False))
    for col, parts in (contains_any or {}).items():
        hit = F.lit(False)
        for p in parts:
            hit = hit | F.coalesce(F.col(col).contains(p), F.lit(False))
        cond = cond & hit
    return cond


def tag_filter(df: DataFrame, equals: dict[str, str] | None = None,
               contains_any: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows whose tags equal ``equals`` and contain one of ``contains_any[col]`` in each col.
    Equalities are plain comparisons (a null tag fails them in a filter anyway), so they
    reach the Parquet reader as pushed filters."""
    for col, value in (equals or {}).items():
        df = df.where(F.col(col) == value)
    if contains_any:
        df = df.where(tag_condition(None, contains_any))
    return df
