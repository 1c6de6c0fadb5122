"""Near-duplicate embeddings of one label, by random-hyperplane signatures.

Equal vectors are merged first. Every table cuts space with its own random hyperplanes; only
vectors that share a signature with another of their label are compared, by exact cosine. A
signature shared by many vectors is split into blocks and compared block by block. No pairs
are written: a comparison gives every vector its number of links, each pair counted in the
first table in which it meets, and one edge to the smallest vector of its local group, from
which connected components are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscope.llm.cells import finite_vector, map_cells, matrix
from streamscope.operators.components import connected_components
from streamscope.session import materialize

#: Vectors of one signature that are compared at once.
BLOCK = 1024


def signatures(vector: Column, tables: int, bits: int, seed: int) -> Column:
    """One signature per table: which side of each random hyperplane a vector lies on."""

    @F.arrow_udf("array<int>")
    def signed(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        out = np.zeros((len(rows), tables), np.int32)
        sizes = np.array([len(v) for v in rows], int)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([seed, size]).normal(size=(size, tables * bits))
            side = np.array([rows[i] for i in at], float) @ planes > 0
            out[at] = side.reshape(len(at), tables, bits) @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, tables, dtype=np.int32), pa.array(out.ravel()))

    return signed(vector)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's connected group."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, root, len(root)).min(axis=1)
        if (new == root).all():
            return root
        root = new


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = 0.98, tables: int = 16, bits: int = 14,
                    seed: int = 1) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links reach, its own included) and ``kept`` (whether
    that is its own).

    With the default tables and bits, a pair at the threshold is missed about three times in
    10,000, closer ones less often. Vectors that are null, all zero or hold null or
    non-finite components, and those with a null label, link with nothing and are kept;
    vectors of different lengths never link. A repeated row counts as another vector. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"),
                          F.col(label_col).alias("label"))
    usable = rows.where(finite_vector(F.col("embedding")) & F.col("label").isNotNull())
    distinct = materialize(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("codes", signatures(F.col("embedding"), tables, bits, seed))
        .withColumns({"v": F.monotonically_increasing_id(), "dims": F.size("embedding"),
                      "group": F.xxhash64("label")}), "vectors")
    key = ["group", "dims", "t", "code"]
    hashed = distinct.select("v", "group", "dims", F.posexplode("codes").alias("t", "code"))
    shared = hashed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    member = (hashed.join(shared, key).withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("v"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("v", *key, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    cells = member.join(distinct.select("v", "label", "embedding", "codes", "copies"), "v")

    def compare(groups: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for g in groups:
            unit = matrix(g["embedding"])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            i, j = g["i"][0].as_py(), g["j"][0].as_py()
            if i != j:
                block = g["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            if not linked.any():
                continue
            ids, codes = g["v"].to_numpy(), matrix(g["codes"]).astype(np.int32)
            order = np.argsort(ids)
            root = np.empty(len(ids), np.int64)
            root[order] = ids[order][_roots(linked[np.ix_(order, order)])]
            for t in range(g["t"][0].as_py()):  # pairs that have met before are counted there
                linked &= codes[:, t, None] != codes[None, :, t]
            links = linked @ g["copies"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(root)], ["v", "links", "root"])

    found = materialize(map_cells(cells, [*key, "i", "j"], compare, "v long, links long, root long"), "links")
    links = found.groupBy("v").agg(F.sum("links").alias("links"))
    groups = connected_components(distinct.select("v"), found.select(F.col("v").alias("src"), F.col("root").alias("dst")))
    member = distinct.select("v", "label", "embedding", "first_id", "copies").join(groups, "v").join(links, "v", "left")
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = member.join(named, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.coalesce("component_id", "vec_id")
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"))
