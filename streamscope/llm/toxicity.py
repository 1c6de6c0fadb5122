"""Toxic documents, found by a string-kernel support vector machine over their words.

The kernel counts the runs of ``ORDER`` letters that two words share as subsequences, each
weighted by ``DECAY`` to the length it spans, and is normalised. Signs and
digits between letters are skipped ("i.d.i.o.t" is "idiot"); inserted letters widen spans
and so change the similarity little, and inflected forms stay close to their stem.

Training works on labelled sentences. A sentence takes its document's label, but only few
sentences of a toxic document are toxic themselves, so each positive sentence is
represented by its most suspicious word (first by how the word is spread over toxic and
clean documents, then by the machine trained before), while all words of clean sentences
are negatives. The machine is linear in the Nystroem features of a set of landmark words:
suspicious words, and the clean words that look most like them. Scoring compares each
distinct word with all landmarks.

A sentence is as toxic as its most toxic word, and a document as its most toxic sentence.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from sys import intern
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.llm.portions import send_few_documents, texts_of

DECAY = 0.6
ORDER = 4
#: Positions that a subsequence may span, and characters of a word that are compared at once.
SPAN = 6
WINDOW = 24
#: The normalised kernel is raised to this power, which keeps it a kernel and sharpens it.
POWER = 3
#: A word's start counts as a letter; letters with accents count as those without.
START = "^"
SYMBOLS = 27
NONE = SYMBOLS**ORDER
SPACED = re.compile(r"(?<!\S)\S(?:\s+\S(?!\S)){3,}")
SIGNS = re.compile(r"[\W\d_]+")
#: Words that are compared with all landmarks at once, and those whose scores a worker remembers.
BLOCK = 128
REMEMBERED = 1 << 16
#: A sentence in parts of up to 2,000 characters that end where a word ends; a longer word is cut.
PARTS = r"(?s)\S.{0,1999}(?!\S)|\S{1,2000}"


def words(text: str) -> set[str]:
    """Distinct lower-case words of a text; a run of single characters ("i d i o t") is also
    one word."""
    text = text.lower()
    found = set(text.split())
    found.update("".join(m[0].split()) for m in SPACED.finditer(text))
    return found


def _windows(word: str) -> list[str]:
    """The word's letters after its start, a long one in overlapping cuts."""
    word = START + SIGNS.sub("", word)
    if len(word) <= WINDOW:
        return [word]
    return [word[i:i + WINDOW] for i in range(0, len(word) - WINDOW // 2, WINDOW // 2)]


def _symbol_codes() -> np.ndarray:
    """Number of each character's letter; one that makes any sum negative for the others."""
    codes = np.full(0x250, -2 * NONE, np.int64)
    for i in range(len(codes)):
        base = unicodedata.normalize("NFD", chr(i))[0]
        if "a" <= base <= "z":
            codes[i] = ord(base) - 96
    codes[ord(START)] = 0
    return codes


CODES = _symbol_codes()


def subsequences(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For words of up to ``WINDOW`` characters: codes and weights of their subsequences,
    equal ones of a word added up and each word's weights of length 1; code ``NONE`` and
    weight 0 fill the rows."""
    width = max(ORDER, *map(len, batch))
    raw = np.array(batch, f"<U{width}").view(np.uint32).reshape(len(batch), width)
    symbols = np.where(raw < len(CODES), CODES[np.minimum(raw, len(CODES) - 1)], CODES[1])
    places = np.array([c for c in combinations(range(width), ORDER) if c[-1] - c[0] < SPAN]).T
    codes = sum(symbols[:, at] * SYMBOLS ** (ORDER - 1 - i) for i, at in enumerate(places))
    # Code and span in one number, so that one sort brings equal subsequences together.
    both = np.where(codes < 0, NONE * 8, codes * 8 + places[-1] - places[0]).astype(np.int32)
    both.sort(axis=1)
    codes, weights = both >> 3, (DECAY ** np.arange(8.0)).astype(np.float32)[both & 7]
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    summed = np.zeros(codes.shape, np.float32)
    summed[new] = np.add.reduceat(weights.ravel(), np.flatnonzero(new.ravel()))
    summed[codes == NONE] = 0
    return codes, summed / np.sqrt(np.maximum((summed**2).sum(axis=1, keepdims=True), 1e-12))


def _blocks(batch: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions, codes and weights of words, in blocks of similar length."""
    order = sorted(range(len(batch)), key=lambda i: len(batch[i]))
    for start in range(0, len(order), BLOCK):
        rows = order[start:start + BLOCK]
        yield np.array(rows), *subsequences([batch[i] for i in rows])


class Landmarks:
    """Words that others are compared with."""

    def __init__(self, marks: list[str]):
        self.marks = marks
        self.place = np.full(NONE + 1, -1, np.int32)
        if marks:
            codes, weights = subsequences(marks)
            used, column = np.unique(codes[weights > 0], return_inverse=True)
            self.table = np.zeros((len(used), len(marks)), np.float32)
            self.table[column, np.nonzero(weights)[0]] = weights[weights > 0]
            self.place[used] = np.arange(len(used))

    def kernel(self, batch: list[str]) -> np.ndarray:
        """Kernel of words and landmarks."""
        out = np.zeros((len(batch), len(self.marks)), np.float32)
        for rows, codes, weights in _blocks(batch):
            place = self.place[codes]
            row, at = np.nonzero(place >= 0)
            if len(row):
                shared = self.table[place[row, at]] * weights[row, at][:, None]
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                out[rows[row[starts]]] = np.add.reduceat(shared, starts, axis=0)
        return out**POWER


class ToxicWords:
    """A trained machine: landmarks, their weights and a bias. ``score`` is positive for toxic
    words."""

    def __init__(self, marks: list[str], weights: np.ndarray, bias: float):
        self.marks, self.weights, self.bias = marks, weights, bias
        self.landmarks = Landmarks(marks)
        self.known: dict[str, float] = {}

    def __reduce__(self):
        return ToxicWords, (self.marks, self.weights, self.bias)

    def score(self, batch: list[str]) -> np.ndarray:
        """Scores of words, given whole."""
        parts = [_windows(w) for w in batch]
        flat = [p for ps in parts for p in ps]
        if not flat:
            return np.zeros(0)
        values = self.landmarks.kernel(flat) @ self.weights + self.bias
        return np.maximum.reduceat(values, np.cumsum([0, *map(len, parts)])[:-1])

    def most_toxic(self, texts: list[str | None]) -> list[float | None]:
        """Score of each text's most toxic word; None for a text without words."""
        found = [words(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*found).difference(self.known))
        letters = [SIGNS.sub("", w) for w in new]
        unseen = list(set(letters).difference(self.known))
        self.known.update(zip(unseen, self.score(unseen).tolist()))
        self.known.update(zip(new, map(self.known.__getitem__, letters)))
        return [max(map(self.known.__getitem__, ws), default=None) for ws in found]


def _solve(features: np.ndarray, target: np.ndarray, cost: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, by Newton steps on its active rows."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float32)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        on = target * (x @ w) < 1
        a = (x[on] * cost[on, None]).astype(float)
        new = np.linalg.solve(ridge + a.T @ x[on], a.T @ target[on])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w[:-1], float(w[-1])


def _contexts(sentences: list[str]) -> Counter[str]:
    """For each word, how many different words come before it. Copies of a text add none."""
    seen: dict[str, set[int]] = {}
    for sentence in sentences:
        before = 0
        for word in sentence.lower().split():
            word = SIGNS.sub("", word)
            for part in _windows(word) if word else ():
                seen.setdefault(part, set()).add(before)
            before = crc32(word.encode())
    return Counter({w: len(contexts) for w, contexts in seen.items()})


def _suspicious(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Words with more contexts in sentences of toxic documents than chance explains, and the
    excess in standard deviations."""
    bad, good = _contexts(toxic), _contexts(clean)
    share = bad.total() / max(1, bad.total() + good.total())
    excess = {w: (n - share * (n + good[w])) / ((n + good[w]) * share * (1 - share)) ** 0.5
              for w, n in bad.items() if n > 1 and share < 1
              # Very common words reach all their contexts early and say little.
              and n * (1 - share) > 5 * good[w] * share}
    level = min(4.5, 0.5 * max(excess.values(), default=0.0))
    return {w: z for w, z in excess.items() if z >= level > 0}


def train(sentences: list[tuple[str, int]], landmarks: int = 120, passes: int = 2) -> ToxicWords:
    """Fit on (sentence, label of its document). Without toxic or clean sentences, or without
    any word typical of toxic documents, the result finds nothing toxic."""
    ranks = _suspicious([s for s, y in sentences if y], [s for s, y in sentences if not y])
    # Equal words share one string, which keeps the sample small in memory.
    toxic, clean = ([{intern(p) for w in words(s) for p in _windows(w)} for s, y in sentences if y == label]
                    for label in (1, 0))
    machine = ToxicWords([], np.zeros(0), -1.0)
    if not ranks or not any(clean):
        return machine
    first = sorted(ranks, key=lambda w: (-ranks[w], w))[:landmarks // 2]
    negatives = sorted(set().union(*clean))
    like = Landmarks(first).kernel(negatives).max(axis=1, initial=0)
    marks = list(dict.fromkeys(first + [negatives[i] for i in np.argsort(-like, kind="stable")]))[:landmarks]
    kernel = Landmarks(marks).kernel
    values, vectors = np.linalg.eigh(kernel(marks).astype(float))
    root = (vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T).astype(np.float32)
    clean_features = kernel(negatives) @ root
    said = sorted(set().union(*toxic))
    for _ in range(passes):
        witnesses = Counter(max(ws, key=lambda p: (ranks.get(p, 0.0), p)) for ws in toxic if ws)
        positives = sorted(w for w in witnesses if ranks.get(w, 0.0) > 0)
        if not positives:
            break
        features = np.vstack([kernel(positives) @ root, clean_features])
        target = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        cost = np.ones(len(target))
        cost[:len(positives)] = [witnesses[w] ** 0.5 for w in positives]
        cost[:len(positives)] *= len(negatives) / cost[:len(positives)].sum()
        weights, bias = _solve(features, target, cost)
        # Unseen insults differ more from the known ones than clean words come near to them,
        # so the border lies a quarter of the way up from the clean words.
        top = float((clean_features @ weights + bias).max(initial=-1))
        bias -= min(0.0, top + (1 - top) / 4)
        machine = ToxicWords(marks, root @ weights, bias)
        ranks = dict(zip(said, (kernel(said) @ (root @ weights) + bias).tolist()))
    return machine


def labelled_sentences(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_documents: int = 3000, max_sentences: int = 24_000) -> list[tuple[str, int]]:
    """A training sample: distinct sentences of up to ``max_documents`` toxic and as many
    clean documents, up to ``max_sentences`` of each kind, chosen by hash. A sentence that
    clean documents share counts as clean; one of over 2,000 characters is
    taken in parts. ``labels`` has ``doc_id`` and ``toxic``."""
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [r for y in (0, 1) for r in known.where(F.col("toxic") == y)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).collect()]
    if not picked:
        return []
    sample = F.broadcast(spark.createDataFrame(picked, known.schema))  # at most twice max_documents rows
    said = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(sample, "doc_id")
            .select("toxic", F.explode(F.split("text", r"[.!?]+\s+|\n+")).alias("sentence"))
            .select("toxic", F.explode(F.regexp_extract_all("sentence", F.lit(PARTS), F.lit(0))).alias("sentence"))
            .groupBy("sentence").agg(F.min("toxic").alias("toxic")))
    return [(r.sentence, r.toxic) for y in (0, 1) for r in said.where(F.col("toxic") == y)
            .orderBy(F.xxhash64("sentence"), "sentence").limit(max_sentences).collect()]


def toxicity(spark: SparkSession, text: Column, machine: ToxicWords) -> Column:
    """Probability-like score of a text column, from 0 to 1; 0.5 and more means toxic. Null
    texts and texts without words score 0."""
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        margins = [m for part in texts_of(texts) for m in sent.value.most_toxic(part)]
        return pa.array([0.0 if m is None else float(1 / (1 + np.exp(-np.clip(4 * m, -50, 50)))) for m in margins],
                        pa.float64())

    return scored(text)
