"""Quality of documents, by gradient-boosted trees over text statistics.

Statistics are binned by quantiles; each tree is grown level by level from gradient
histograms over the bins. All trees have the same depth and lie in flat arrays, so that a
batch of documents goes down a tree with one indexing step per level.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.llm.portions import send_few_documents, texts_of

STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", "repeated_words", "letters", "upper",
              "digits", "white", "points", "pipes", "marks", "other_signs", "distinct_lines", "line_words", "long_words")
BINS = 64


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, named by ``STATISTICS``; zeros for an empty one."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(raw)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = lambda chars: float(count[list(chars)].sum()) / size
    lines = [line for line in raw.split(b"\n") if line.strip()]
    different = Counter(words)
    upper, lower = share(range(65, 91)), share(range(97, 123))
    return [float(np.log1p(n)), (size - float(count[[32, 10, 13, 9]].sum())) / n, len(different) / n ** 0.8,
            max(different.values()) / n, sum(map(eq, words, words[1:])) / n, upper + lower + share(range(128, 256)),
            upper, share(range(48, 58)), share((32, 10, 13, 9)), share(b".,;:"), share(b"|"), share(b"!?"),
            share(b"#$%&*@^~<>{}[]\\_=+/"), len(set(lines)) / len(lines), float(np.log1p(n / len(lines))),
            sum(len(w) > 20 for w in different) / len(different)]


@dataclass
class Trees:
    """``split[t, node]`` is the statistic and ``border[t, node]`` the highest value that goes
    left; children of node i are 2i + 1 and 2i + 2, and the last level holds ``leaf``."""

    split: np.ndarray
    border: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, row = np.full(len(x), self.start), np.arange(len(x))
        inner = self.split.shape[1]
        for split, border, leaf in zip(self.split, self.border, self.leaf):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[row, split[node]] > border[node])
            total += leaf[node - inner] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1,
          smooth: float = 5.0) -> Trees:
    """Fit labels 0 and 1. With a single label, or none, all predictions are its share."""
    inner, width = 2**depth - 1, x.shape[1]
    mean = (y.sum() + 1) / (len(y) + 2)
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                  float(np.log(mean / (1 - mean))))
    if len(set(y.tolist())) < 2:
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    total = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            sums = np.stack([[np.bincount((node - first) * BINS + binned[:, f], w, size * BINS).reshape(size, BINS)
                              for f in range(width)] for w in (slope, bend)])
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            right = whole - left
            gain = (left[0]**2 / (left[1] + smooth) + right[0]**2 / (right[1] + smooth)
                    - whole[0]**2 / (whole[1] + smooth))
            gain[(left[1] < 1) | (right[1] < 1)] = 0
            flat = gain.transpose(1, 0, 2).reshape(size, -1)
            best = flat.argmax(axis=1)
            for i, b in enumerate(best):
                f, cut = divmod(int(b), BINS)
                if flat[i, b] > 1e-9 and cut < len(cuts[f]):
                    model.split[t, first + i], model.border[t, first + i] = f, cuts[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.split[t, node]] > model.border[t, node])
        node -= inner
        leaf = np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + smooth)
        model.leaf[t] = rate * leaf
        total += model.leaf[t, node]
    return model


def labelled_statistics(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        max_documents: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of up to ``max_documents`` documents, chosen by hash. ``labels``
    has ``doc_id`` and ``quality``; repeated labels of a document count once, as the highest."""
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    measured = F.arrow_udf(lambda texts: pa.array([statistics(t) for part in texts_of(texts) for t in part], pa.list_(pa.float64())),
                           "array<double>")
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(known), "doc_id")
            .select("doc_id", "quality", measured("text").alias("x")).orderBy("doc_id").limit(2 * max_documents).collect())
    return np.array([r.x for r in rows], float).reshape(-1, len(STATISTICS)), np.array([r.quality for r in rows], float)


def quality(spark: SparkSession, text: Column, model: Trees) -> Column:
    """Probability that a text has quality label 1; null texts count as empty, and empty ones
    are scored like any other."""
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        x = np.array([statistics(t) for part in texts_of(texts) for t in part], float).reshape(-1, len(STATISTICS))
        return pa.array(sent.value.predict(x), pa.float64())

    return scored(text)
