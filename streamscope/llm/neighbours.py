"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects vectors on a few random directions and cuts every direction into cells of
equal width; a bucket is a combination of cells. A query visits, in every table, the buckets
that its neighbours most likely fall into, in the order of that probability: it follows from
how far the cells lie from the query's own projections. All candidates are ranked by their
exact inner product; each partition merges what its buckets found before anything is
shuffled.

Every query is first compared with a sample of the vectors. The k nearest of the sample are
candidates themselves, and whatever ranks behind all of them cannot be among the k nearest
of all, so buckets report only better ones.

The largest inner product is made the smallest distance by one more component, which brings
vectors to the length of the longest of about their own length, so that a few very long ones
do not blur the rest. Large buckets are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamscope.llm.cells import finite_vector, map_cells, matrix
from streamscope.session import materialize

#: Vectors and queries that are compared at once, and found pairs kept before they are merged.
BLOCK = 2048
HELD = 1 << 20
#: Cells on either side of the middle that are told apart in one direction.
REACH = 8
NORMAL = np.vectorize(lambda z: 0.5 * (1 + erf(z / 2**0.5)), otypes=[float])


class Tables:
    """Random projections of all tables."""

    def __init__(self, dims: int, tables: int, directions: int, width: float, seed: int):
        rng = np.random.default_rng([seed, dims])
        self.tables, self.width = tables, width
        self.directions = rng.normal(size=(tables, dims + 1, directions))
        self.offsets = rng.uniform(0, width, size=(tables, 1, directions))

    def _projected(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.hstack([vectors, last]) @ self.directions + self.offsets

    def _code(self, cells: np.ndarray) -> np.ndarray:
        return (np.clip(cells, -REACH, REACH - 1) + REACH) @ (2 * REACH) ** np.arange(cells.shape[-1])

    def buckets(self, vectors: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """Bucket of each vector (rows) in each table (columns)."""
        x = vectors / longest[:, None]
        last = np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1, keepdims=True)))
        cells = np.floor(self._projected(x, last) / self.width).astype(np.int64)
        return self._code(cells).T

    def probes(self, vectors: np.ndarray, count: int, radius: float) -> np.ndarray:
        """The ``count`` likeliest buckets per query and table for neighbours at ``radius``."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        at = self._projected(vectors / lengths, np.zeros(lengths.shape))
        home = np.floor(at / self.width)
        steps = np.array([-1, 0, 1])
        low = (home[..., None] + steps) * self.width - at[..., None]
        chance = np.log(np.maximum(NORMAL((low + self.width) / radius) - NORMAL(low / radius), 1e-12))
        moves = np.stack(np.meshgrid(*[steps] * at.shape[-1], indexing="ij"), -1).reshape(-1, at.shape[-1])
        out = np.empty((len(vectors), self.tables, min(count, len(moves))), np.int64)
        for t in range(self.tables):
            total = sum(chance[t, :, d][:, moves[:, d] + 1] for d in range(at.shape[-1]))
            best = np.argsort(-total, axis=1, kind="stable")[:, :count]
            out[:, t] = self._code((home[t][:, None] + moves[best]).astype(np.int64))
        return out


def _hashed(vector: Column, longest: Column, tables: int, directions: int, width: float, seed: int,
            probes: int, radius: float) -> Column:
    """Buckets per table; ``probes`` of them for queries, one (0) for other vectors."""

    @F.arrow_udf("array<array<long>>")
    def hashed(vectors: pa.Array, longest: pa.Array) -> pa.Array:
        rows, scale = vectors.to_pylist(), longest.to_numpy(zero_copy_only=False)
        out: list = [None] * len(rows)
        for size in {len(v) for v in rows}:
            at = [i for i, v in enumerate(rows) if len(v) == size]
            made = Tables(size, tables, directions, width, seed)
            for start in range(0, len(at), BLOCK):
                part = at[start:start + BLOCK]
                x = np.array([rows[i] for i in part], float)
                got = made.probes(x, probes, radius) if probes else made.buckets(x, scale[part])[..., None]
                for i, codes in zip(part, got.tolist()):
                    out[i] = codes
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    return hashed(vector, longest)


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best distinct vectors of each query; ties go to the smaller id."""
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (vector[1:] != vector[:-1])
    query, vector, score = query[new], vector[new], score[new]
    starts = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
    rank = np.arange(len(query)) - np.repeat(starts, np.diff([*starts, len(query)]))
    return query[rank < k], vector[rank < k], score[rank < k]


def _with_sample(queries: DataFrame, rows: DataFrame, k: int, size: int) -> DataFrame:
    """``queries`` with the nearest of ``size`` of the ``rows`` (``near``: ids and scores, best
    first) and the ``k``-th of them, which others have to beat (``floor``, ``floor_id``)."""
    sample: dict[int, tuple[list, list]] = {}
    for row in rows.select("id", "vector", "dims").orderBy(F.xxhash64("id"), "id").limit(size).toLocalIterator():
        ids, vectors = sample.setdefault(row.dims, ([], []))
        ids.append(row.id)
        vectors.append(np.array(row.vector, float))
    sent = rows.sparkSession.sparkContext.broadcast({d: (np.array(i), np.array(v)) for d, (i, v) in sample.items()})

    @F.arrow_udf("array<struct<vec_id: long, score: double>>")
    def nearest(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        out = []
        for query, vector in zip(ids.to_pylist(), vectors):
            x = np.array(vector.as_py(), float)
            others, y = sent.value.get(len(x), (np.zeros(0, np.int64), np.zeros((0, len(x)))))
            near = y @ x
            near[others == query] = -np.inf
            at = np.flatnonzero(near > -np.inf)
            score = np.einsum("ij,ij->i", np.broadcast_to(x, (len(at), len(x))), y[at])
            _, best, score = _best(np.zeros(len(at), np.int64), others[at], score, k)
            out.append([{"vec_id": v, "score": s} for v, s in zip(best.tolist(), score.tolist())])
        return pa.array(out, pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())])))

    last = F.get("near", F.lit(k - 1))
    return (queries.withColumn("near", nearest("id", "vector"))
            .withColumns({"floor": F.coalesce(last.score, F.lit(float("-inf"))), "floor_id": F.coalesce(last.vec_id, F.lit(-1))}))


def _compare(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``index`` and ``queries`` with (id, vector, dims, t, bucket), queries also with ``floor``
    and ``floor_id`` -> the best pairs that do not rank behind the floor."""
    key = ["dims", "t", "bucket"]
    sizes = (index.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("ni"))
             .join(queries.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("nq")), key))

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("nq", "ni") if asks else ("ni", "nq")
        return (rows.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("id"), own).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("id", "vector", "floor", "floor_id", F.lit(asks).alias("asks"), *key, F.col("other" if asks else "own").alias("i"),
                        F.col("own" if asks else "other").alias("j")))

    def search(groups: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> list[tuple[np.ndarray, ...]]:
            return [_best(*(np.concatenate(c) for c in zip(*held)), k)] if held else []

        for g in groups:
            asks = g["asks"].to_numpy()
            ids, x = g["id"].to_numpy(), matrix(g["vector"])
            floor, floor_id = (g[c].to_numpy() for c in ("floor", "floor_id"))
            q, v = np.flatnonzero(asks), np.flatnonzero(~asks)
            if not len(q) or not len(v):
                continue
            near = x[q] @ x[v].T
            near[ids[q][:, None] == ids[v][None, :]] = -np.inf
            if len(v) > k:
                kth = np.partition(near, -k, axis=1)[:, -k]
                near[near < (kth - 1e-9 * np.abs(kth))[:, None]] = -np.inf
            least, least_id = floor[q], floor_id[q]
            margin = 1e-9 * np.abs(np.where(np.isfinite(least), least, 0))
            a, b = np.nonzero((near > -np.inf) & (near >= (least - margin)[:, None]))
            # Summed row by row, so that equal vectors get equal scores.
            score = np.einsum("ij,ij->i", x[q[a]], x[v[b]])
            good = (score > least[a]) | (ids[v[b]] <= least_id[a])
            held.append((ids[q[a]][good], ids[v[b]][good], score[good]))
            if sum(len(h[0]) for h in held) > HELD:
                held = merged()
                if len(held[0][0]) > HELD // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held.pop())), ["query_id", "vec_id", "score"])
        for h in merged():
            yield pa.RecordBatch.from_arrays(list(map(pa.array, h)), ["query_id", "vec_id", "score"])

    no_floor = {"floor": F.lit(0.0), "floor_id": F.lit(0).cast("long")}
    pairs = map_cells(dealt(index.withColumns(no_floor), False).unionByName(dealt(queries, True)), [*key, "i", "j"],
                      search, "query_id long, vec_id long, score double")
    return pairs


def _visited(rows: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` with each bucket (``t``, ``bucket``) of ``rows``."""
    return (rows.select(*own, F.posexplode("buckets").alias("t", "buckets"))
            .select(*own, "t", F.explode(F.array_distinct("buckets")).alias("bucket")))


def _well_offered(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``id`` of the queries whose buckets in one table hold over ``k`` of the ``rows``: ``k``
    others and perhaps the query itself. The buckets of a table share no vector, so counting
    them needs no pairs."""
    key = ["dims", "t", "bucket"]
    sizes = _visited(rows, "dims").groupBy(*key).agg(F.count("*").alias("n"))
    return (_visited(queries, "id", "dims").join(sizes, key).groupBy("id", "t").agg(F.sum("n").alias("n"))
            .groupBy("id").agg(F.max("n").alias("n")).where(F.col("n") > k).select("id"))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, tables: int = 6, directions: int = 7, width: float = 2.4, probes: int = 24,
                       radius: float = 1.05, sample: int = 2048, seed: int = 1) -> DataFrame:
    """The ``k`` largest inner products of each query vector with others: ``query_id``, ``rank``
    from 1, ``vec_id``, ``score``; ties go to the smaller id.

    ``sample`` vectors, chosen by hash, are compared with every query first; they are held in
    memory. Queries are the rows for which ``is_query`` holds; a query is never its own neighbour.
    Vectors that are null, all zero or hold null or non-finite components, and rows without
    an id, take no part; only vectors of one length are compared. Queries for which no single
    table offers ``k`` candidates are compared with every vector, whatever the sample holds.
    Ids are whole numbers; other columns are ignored, and an empty table gives an empty result.
    """
    length = F.sqrt(F.aggregate(vector_col, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = (vectors.where(finite_vector(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                    F.size(vector_col).alias("dims"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                    length.alias("length"), F.round(F.log2(length)).alias("scale")))
    # One row for each power of two that lengths have.
    longest = rows.groupBy("dims", "scale").agg(F.max("length").alias("longest"))

    def codes(count: int) -> Column:
        return _hashed(F.col("vector"), F.col("longest"), tables, directions, width, seed, count, radius)

    rows = materialize(rows.join(longest, ["dims", "scale"]).drop("length", "scale").withColumn("buckets", codes(0)), "vectors")
    queries = materialize(_with_sample(rows.where("asks"), rows, k, sample).withColumn("buckets", codes(probes)), "queries")
    sampled = queries.select(F.col("id").alias("query_id"), F.inline("near"))
    own = ["id", "vector", "dims"]
    pairs = _compare(_visited(rows, *own), _visited(queries, *own, "floor", "floor_id"), k)
    found = materialize(_ranked(pairs.unionByName(sampled), k), "neighbours")
    short = materialize(queries.join(_well_offered(rows, queries, k), "id", "left_anti").select(*own, "floor", "floor_id"), "queries")
    if short.isEmpty():
        return found
    everywhere = {"t": F.lit(-1), "bucket": F.lit(0).cast("long")}
    rest = _ranked(_compare(rows.select(*own).withColumns(everywhere), short.withColumns(everywhere), k), k)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
