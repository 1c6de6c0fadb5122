"""Connected components of an undirected graph by alternating star contraction.

Every edge points from the larger to the smaller vertex. A round first moves the lower end
of each edge to that vertex's own smallest neighbour (the jump that halves long chains),
then hangs all lower neighbours of a vertex under the smallest of them. Components turn
into stars around their smallest vertex in a number of rounds that grows with the
logarithm of their size. Only joins and aggregations with partial sums are used, so a hub
with very many neighbours is spread over tasks; each round is written to the checkpoint
folder, so a lost executor does not replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamscope.session import materialize


def _smallest(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("hi").alias("_of")).agg(F.min("lo").alias(name))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(v)``, ``edges(src, dst)`` -> ``(v, component)`` where component is the
    smallest vertex reachable from v, itself included.

    Vertices may be of any orderable type; repeated edges and loops are allowed, edges with
    a null end are ignored, and a vertex without edges is its own component.
    """
    stars = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct(), "edges")
    state = _state(stars)
    while state[0]:
        jump = _smallest(stars, "_low")
        jumped = (stars.join(jump, F.col("lo") == F.col("_of"), "left")
                  .select("hi", F.coalesce("_low", "lo").alias("lo")).distinct())
        hung = jumped.join(_smallest(jumped, "_root"), F.col("hi") == F.col("_of"))
        stars = materialize(
            hung.select(F.explode(F.array(F.struct("hi", F.col("_root").alias("lo")),
                                          F.struct(F.col("lo").alias("hi"), F.col("_root").alias("lo")))).alias("e"))
            .select("e.*").where(F.col("hi") != F.col("lo")).distinct(), "edges")
        previous, state = state, _state(stars)
        if state == previous:
            break
    return (vertices.select("v").distinct()
            .join(stars.select(F.col("hi").alias("v"), F.col("lo").alias("component")), "v", "left")
            .select("v", F.coalesce("component", "v").alias("component")))
