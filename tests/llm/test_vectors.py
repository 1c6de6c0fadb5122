"""Vector operators against brute force over made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from streamscope.llm import embedding_duplicates, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")
ODD = [(9001, None, 1), (9002, [0.0, 0.0], 1), (9003, [1.0, None], 1), (9004, [NAN, 1.0], 1), (9005, [INF, 1.0], 1),
       (9006, [], 1), (9007, [3.0, 4.0], None)]


def vectors(seed, groups=8, copies=12, alone=150, dims=16, spread=0.035):
    rng = np.random.default_rng(seed)
    x = [c + spread * rng.normal(size=dims) for c in rng.normal(size=(groups, dims)) for _ in range(copies)]
    x = np.float32([*x, *rng.normal(size=(alone, dims)), x[0], x[0], x[20]])
    return rng.permutation(len(x)), x, rng.integers(0, 2, len(x))


def test_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 4)  # so that groups are split
    ids, x, labels = vectors(1)
    labels[:96] = np.repeat(np.arange(8) % 2, 12)
    labels[-3:] = labels[0], labels[0], labels[20]
    rows = [(int(i), v.tolist(), int(c)) for i, v, c in zip(ids, x, labels)]
    got = {r.vec_id: r for r in embedding_duplicates.near_duplicates(
        spark.createDataFrame(rows + ODD, SCHEMA).withColumn("links", F.lit(1))).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 300
    root = ids.copy()
    while (new := np.minimum(root, np.where(linked, root, 10**6).min(axis=1))).tolist() != root.tolist():
        root = new
    for i, n, r in zip(ids.tolist(), linked.sum(axis=1).tolist(), root.tolist()):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (n, r, i == r)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _, _ in ODD)
    assert embedding_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def exact(ids, x, queries, k):
    score = np.einsum("qd,nd->qn", x[queries].astype(float), x.astype(float))
    out = {}
    for q, s in zip(queries, score):
        order = np.lexsort((ids, -s))
        out[int(ids[q])] = [int(ids[i]) for i in order if i != q][:k]
    return out


def search(spark, rows, **more):
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, **more)
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    ids, x = rng.permutation(3000), np.float32(rng.normal(size=(3000, 32)))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = search(spark, [(int(i), v.tolist(), 0) for i, v in zip(ids, x)] + ODD, sample=100)
    want = exact(ids, x, np.flatnonzero(ids % 5 == 0), 20)
    assert got.keys() - {9005} == want.keys()
    hits = [len({v for _, v, _ in got[q]} & set(want[q])) for q in want]
    assert np.mean(hits) / 20 >= 0.9
    for q, rows in got.items():
        assert [r for r, _, _ in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))


def test_neighbours_of_outlying_vectors_are_the_best_of_all(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16)) * 0.01
    x[:, 0] += 1
    x[:50:5, 0] -= 2  # ten queries that point away from all others
    x = np.float32(x / np.linalg.norm(x, axis=1, keepdims=True))
    got = search(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)], sample=100, probes=1)
    want = exact(np.arange(3000), x, range(0, 50, 5), 20)
    assert {q: [v for _, v, _ in got[q]] for q in want} == want


def test_neighbours_of_few_vectors_are_all_found(spark):
    x = np.float32([[1, 0], [1, 0], [0, 2], [-3, 1], [1, 0]])
    got = search(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(None, [1.0, 1.0], 0)])
    assert got == {0: [(1, 1, 1.0), (2, 4, 1.0), (3, 2, 0.0), (4, 3, -3.0)]}
    assert search(spark, []) == {}


def test_neighbours_among_many_equal_vectors_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(3)
    x = np.float32(rng.normal(size=(1500, 8)))
    x[200:1200] = x[200]
    got = search(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)], sample=50)
    score = float((x[200].astype(float) ** 2).sum())
    better = {i for i in range(1500) if x[i].astype(float) @ x[200].astype(float) > score + 1e-6}
    equal = [v for _, v, _ in got[1000] if v not in better]
    assert equal == list(range(200, 200 + len(equal))) and len(got[1000]) == 20
