"""Ranked search, against scores of all pairs by the stated formula."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from streamscope.llm import lexical_search
from tests.llm.test_documents import ODD, WORDS, noise, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k=10):
    """(item, rank, doc_id, score) by comparing every document with every item."""
    said = [(i, Counter(plain_terms(t))) for i, t in docs]
    said = [(i, c) for i, c in said if c]
    n, length = len(said), sum(c.total() for _, c in said)
    df = Counter(t for _, c in said for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in said:
            m = 100 - 75 + (75 * c.total() * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in plain_terms(text))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return out


@pytest.mark.parametrize("block", [1000, 7])
def test_rankings_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "ITEMS", block)
    r = random.Random(11)
    rare = [f"w{i}" for i in range(300)]
    said = [" ".join(r.choices(rare, k=r.randrange(1, 40)) + r.choices(WORDS, k=20)) for _ in range(1500)]
    said += ODD + noise(100) + texts(100) + said[:40]
    docs = [(i if i % 50 else None, t) for i, t in enumerate(said)]
    items = [(i, " ".join(r.choices(rare, k=8) + r.choices(WORDS, k=3))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "nowhere"), (23, "Alpha alpha ALPHA"), (24, said[5]), (None, "漢字 é w7")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int")
    got = lexical_search.search(frame, spark.createDataFrame(items + items[:2], "item_id long, text string"))
    order = lambda rows: sorted(map(tuple, rows), key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    assert order(got.collect()) == order(plain_search(docs, items))


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert [tuple(r) for r in lexical_search.search(docs, items).collect()] == plain_search([(1, "a b")], [("x", "a")])
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs.where("doc_id = 2"), items).count() == 0


def test_bounds_skip_most_pairs():
    """Documents of other topics than an item are left out as whole batches."""
    rng = np.random.default_rng(12)
    topic = rng.integers(0, 16, 4000)
    docs = np.zeros((4000, 320))
    docs[np.arange(4000)[:, None], topic[:, None] * 20 + rng.integers(0, 20, (4000, 8))] = rng.integers(1, 900, (4000, 8))
    items = np.zeros((64, 320))
    items[np.arange(64)[:, None], np.arange(64)[:, None] % 16 * 20 + rng.integers(0, 20, (64, 5))] = 1000.0
    best, scored = lexical_search.Rankings(items, 10), [0]
    merge = best._merge
    best._merge = lambda item, s, ids: (scored.__setitem__(0, scored[0] + len(s)), merge(item, s, ids))
    for i in range(0, 4000, 1000):
        best.add(docs[i:i + 1000], np.arange(i, i + 1000))
    want = np.sort(items @ docs.T, axis=1)[:, ::-1][:, :10]
    assert (best.scores[np.argsort(best.order)] == want).all()
    assert scored[0] < 64 * 4000 / 16
