"""Connected components against union-find, on chains, hubs and random graphs."""

import random

import pytest

from streamscope.operators.components import connected_components


def union_find(vertices, edges):
    root = {v: v for v in vertices}

    def find(v):
        while root[v] != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {v: find(v) for v in vertices}


def random_graph(n, m, seed):
    r = random.Random(seed)
    return [(r.randrange(n), r.randrange(n)) for _ in range(m)]


@pytest.mark.parametrize("n, edges", [
    (1000, [(i, i + 1) for i in range(999)]),
    (300, [(0, i) for i in range(1, 150)] + [(299, i) for i in range(150, 299)]),
    (200, random_graph(200, 120, 1)),
    (5, []),
    (4, [(1, 1), (2, 3), (3, 2), (2, 3)]),
])
def test_components_equal_union_find(spark, n, edges):
    order = list(range(n))
    random.Random(3).shuffle(order)
    edges = [(order[a], order[b]) for a, b in edges]
    got = connected_components(spark.range(n).toDF("v"), spark.createDataFrame(edges, "src long, dst long"))
    assert dict(map(tuple, got.collect())) == union_find(range(n), edges)
