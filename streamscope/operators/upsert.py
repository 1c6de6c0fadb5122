"""Field-by-field upserts: rows with the same key merge into one, and each field takes its
last non-null value under an ordering. The merge is associative, commutative and
idempotent, so batches can be applied in any grouping and re-applied after a failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_last_non_null(rows: DataFrame, keys: list[str], fields: list[str], order: Column,
                        null_safe_keys: bool = True) -> DataFrame:
    """One row per key; each field is the value of the row with the largest ``order`` among
    rows where that field is not null (null when it is null everywhere).

    Grouping treats null keys as equal to each other, as SQL grouping does.
    """
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields]
    return rows.groupBy(*keys).agg(*aggs)


def provenance_columns(fields: list[str], order: Column) -> list[Column]:
    """Per field, the ordering key of the row its value came from (null for null values).
    Stored beside merged rows so later merges keep the same winner."""
    return [F.when(F.col(f).isNotNull(), order).alias(f"_src_{f}") for f in fields]


def merge_with_provenance(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Merge rows that carry ``_src_<field>`` ordering keys; keeps the keys for the next merge."""
    aggs = []
    for f in fields:
        aggs.append(F.max_by(F.col(f), F.col(f"_src_{f}")).alias(f))
        aggs.append(F.max(F.col(f"_src_{f}")).alias(f"_src_{f}"))
    return rows.groupBy(*keys).agg(*aggs)


def upsert_rows(existing: DataFrame, batch: DataFrame, keys: list[str], fields: list[str], position: str) -> DataFrame:
    """Merge ``batch`` into ``existing``: one row per key (null keys equal), each field the
    last non-null value in batch order if the batch has one, else the last in existing
    order, else null. ``position`` orders rows inside each input."""
    tagged = existing.select(*keys, *fields, F.struct(F.lit(0).alias("b"), F.col(position).alias("p")).alias("_o")).unionByName(
        batch.select(*keys, *fields, F.struct(F.lit(1).alias("b"), F.col(position).alias("p")).alias("_o")))
    return merge_last_non_null(tagged, keys, fields, F.col("_o"))


def upsert_table(spark, root: str, batch: DataFrame, keys: list[str], fields: list[str], position: str,
                 schema) -> str:
    """Upsert ``batch`` into the latest version of the table at ``root`` and write the
    result as the next version. Rows of the stored version keep their stored order."""
    from streamscope.operators.versions import read_latest, write_next

    current = read_latest(spark, root, schema)
    current = current.withColumn(position, F.monotonically_increasing_id())
    merged = upsert_rows(current, batch, keys, fields, position)
    return write_next(merged.select(*schema.fieldNames()), root)
