"""Substring and prefix matching of ids against small pattern lists, planned as equi-joins.

A condition such as ``server_id contains member_id`` would plan as a nested-loop join.
Instead every distinct id is cut into its substrings of exactly the lengths that the
patterns have, and the substrings are equi-joined to the patterns. The work grows with
the number of distinct ids times their length, never with ids times patterns, and the
join can shuffle on the substring when neither side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pattern_lengths(patterns: DataFrame, pattern_col: str) -> list[int]:
    # Distinct pattern lengths: at most the longest pattern's length, a handful of values.
    rows = (
        patterns.select(F.length(pattern_col).alias("n"))
        .where(F.col("n") > 0)
        .distinct()
        .collect()
    )
    return sorted(int(r["n"]) for r in rows)


def _pieces(ids: DataFrame, id_col: str, lengths: list[int], prefix_only: bool) -> DataFrame:
    if not lengths:
        return ids.select(F.col(id_col), F.lit(None).cast("string").alias("_piece")).where(F.lit(False))
    n = F.length(F.col(id_col))
    with_len = ids.select(F.col(id_col), F.explode(F.array(*[F.lit(x) for x in lengths])).alias("_len"))
    with_len = with_len.where(n >= F.col("_len"))
    if prefix_only:
        return with_len.select(F.col(id_col), F.expr(f"substring(`{id_col}`, 1, _len)").alias("_piece"))
    with_pos = with_len.select(
        F.col(id_col), F.col("_len"), F.explode(F.sequence(F.lit(1), n - F.col("_len") + 1)).alias("_pos")
    )
    return with_pos.select(F.col(id_col), F.expr(f"substring(`{id_col}`, _pos, _len)").alias("_piece"))


def contains_matches(
    ids: DataFrame, id_col: str, patterns: DataFrame, pattern_col: str, prefix_only: bool = False
) -> DataFrame:
    """Distinct (id, pattern row) pairs where the id contains the pattern literally
    (or starts with it when ``prefix_only``). Case-sensitive; empty patterns never match.

    ``patterns`` may carry extra columns (group, role, ...); they are kept. The pattern
    column itself is kept too. Each distinct id is matched once, however many fact rows
    carry it.
    """
    distinct_ids = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    lengths = _pattern_lengths(patterns, pattern_col)
    pieces = _pieces(distinct_ids, id_col, lengths, prefix_only).distinct()
    pats = patterns.where(F.length(pattern_col) > 0)
    joined = pieces.join(pats, pieces["_piece"] == pats[pattern_col], "inner").drop("_piece")
    return joined.distinct()
