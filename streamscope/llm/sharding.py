"""Shards that all hold the corpus mixture, by proportional stratified interleaving.

Documents are shuffled by a seeded hash within their source, and each gets the fraction of
the source that lies before it. Sorted by that fraction, the sources are interleaved in
proportion, and cutting the order into equal pieces gives every shard the same mixture.

Ranks are found without one task per source: the hash order is cut into ranges, each range is
numbered by itself, and the small table of range sizes says where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamscope.session import materialize

RANGES = 1024


def _ranked(rows: DataFrame, group: list[str], part: Column, order: list[str], rank: str, total: str) -> DataFrame:
    """Add ``rank`` (from 0) and ``total`` (number of rows) within ``group``. ``part`` is a
    number that never falls in ``order``."""
    rows = rows.withColumn("_part", part)
    sizes = rows.groupBy(*group, "_part").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                          F.sum("_n").over(whole).alias(total))
    within = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return (rows.withColumn(rank, within).join(starts, [*group, "_part"])
            .withColumn(rank, F.col(rank) - 1 + F.col("_start")).drop("_part", "_start"))


def stratified_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                      source_col: str = "source", seed: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (bytes of the text in UTF-8 plus
    8), ``text_crc32``, ``shard`` and ``slot`` (from 0 within the shard, without gaps).

    Shards differ by at most one row, and each source is spread over them in proportion. A
    null text counts as empty and a null source as the empty name; null ids and repeated rows
    are placed like any others. With fewer documents than shards, some shards stay empty;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                    (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("mix", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "shards")
    tie = ["mix", "doc_id", "text_crc32", "size"]
    # The order of signed numbers: the ranges run from the negative half up.
    part = F.floor(F.col("mix") / F.lit(2.0**64 / RANGES))
    ranked = materialize(_ranked(rows, ["source"], part, tie, "before", "of")
                         .withColumn("share", (F.col("before") + 0.5) / F.col("of")).drop("before", "of"), "shards")
    placed = _ranked(ranked.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("share") * RANGES),
                     ["share", "source", *tie], "place", "rows")
    shard = F.expr(f"place * {shards} div rows")
    return placed.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        F.expr(f"place - (shard * rows + {shards - 1}) div {shards}").alias("slot"))
