"""Nested configuration documents (brands by unit, trackers, resource groups by role) turned
into relational rows, so the jobs can join them like any other table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_config_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Each document ``{"brands": {unit: {brand: {"release_id": id}}}, "trackers":
    {tracker: {"server_code": code}}, "resource_groups": {group: {role: [ids]}}}`` to
    rows (kind, parent, name, value, position); position is the member's list index."""
    v = F.try_parse_json(F.col(doc_col))
    parsed = docs.select(v.alias("v")).select(
        F.expr("try_cast(variant_get(v, '$.brands') AS map<string, map<string, struct<release_id: string>>>)").alias("b"),
        F.expr("try_cast(variant_get(v, '$.trackers') AS map<string, struct<server_code: string>>)").alias("t"),
        F.expr("try_cast(variant_get(v, '$.resource_groups') AS map<string, map<string, array<string>>>)").alias("g"),
    )
    units = parsed.select(F.explode("b").alias("unit", "brands"))
    brands = units.select("unit", F.explode("brands").alias("brand", "spec")).select(
        F.lit("brand").alias("kind"), F.col("unit").alias("parent"), F.col("brand").alias("name"),
        F.col("spec.release_id").alias("value"), F.lit(None).cast("int").alias("position"))
    trackers = parsed.select(F.explode("t").alias("tracker", "spec")).select(
        F.lit("tracker").alias("kind"), F.lit(None).cast("string").alias("parent"), F.col("tracker").alias("name"),
        F.col("spec.server_code").alias("value"), F.lit(None).cast("int").alias("position"))
    roles = parsed.select(F.explode("g").alias("group", "roles")).select("group", F.explode("roles").alias("role", "ids"))
    members = roles.select("group", "role", F.posexplode("ids").alias("position", "id")).select(
        F.lit("member").alias("kind"), F.col("group").alias("parent"), F.col("role").alias("name"),
        F.col("id").alias("value"), F.col("position").cast("int"))
    return brands.unionByName(trackers).unionByName(members)
