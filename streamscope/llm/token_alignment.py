"""Alignment of two tokenizers' tokens over the same texts.

Both token lists are laid over the bytes of a text. Ends that both have in common (the
intersection of two dictionaries from end to index) cut them into groups, and within a group
every pair of tokens whose bytes overlap is a link. Links are counted over the whole corpus,
which tells what one vocabulary's tokens usually are in the other.

Neither tokenizer merges across a space between two other characters, so a word is aligned
once and remembered. Only distinct pairs are counted and sent on.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamscope.llm.portions import send_few_documents, texts_of
from streamscope.session import materialize

#: A space between two characters that are no white space.
BETWEEN = re.compile(r" (?=\S)(?<=\S )")
#: Words that are aligned at once; their dictionaries fit in a processor's cache.
WORDS = 8000
#: Characters of the words whose alignment a worker remembers.
REMEMBERED = 1 << 21
#: Pairs of tokens whose counts are sent to the workers at once (24 bytes each).
PAIRS_AT_ONCE = 1 << 20
#: A pair of token ids in one number.
SHIFT = 32
FIELDS = ("n_a", "n_b", "n_groups", "groups", "pairs", "times")


def _byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def overlaps(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int]]:
    """Index pairs of the tokens of one group whose bytes overlap."""
    i = j = 0
    while i < len(ends_a) and j < len(ends_b):
        yield i, j
        a, b = ends_a[i], ends_b[j]
        i, j = i + (a <= b), j + (b <= a)


class Aligner:
    """Two tokenizers: a byte-level one (``tokenizers`` JSON) that gets each text after a
    space, and a ``sentencepiece`` model, which adds that space itself."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        self.bytes_a = {i: bytes(map(letters.get, t)) if letters.keys() >= set(t) else b""
                        for t, i in self.a.get_vocab().items()}
        names = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode()
                        for i, t in enumerate(names)]
        self.sizes_a = {i: len(t) for i, t in self.bytes_a.items()}
        self.sizes_b = list(map(len, self.bytes_b))
        # A model with a piece that goes on after a space has to see whole texts.
        self.apart = not any(re.search(rb"[^ ] ", t) for t in self.bytes_b)
        # Words met since the last change of shifts, and those of the shift before.
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}
        self.groups: dict[tuple, tuple[str, bytes]] = {}
        self.held = 0

    def group(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """A group as text, and its linked pairs."""
        ends_a = list(accumulate(map(self.sizes_a.__getitem__, a)))
        ends_b = list(accumulate(map(self.sizes_b.__getitem__, b)))
        pairs = np.array([a[i] << SHIFT | b[j] for i, j in overlaps(ends_a, ends_b)], np.int64)
        return ",".join(map(str, a)) + "|" + ",".join(map(str, b)), pairs.tobytes()

    def learn(self, words: list[str]) -> None:
        """Align words that come after a space: token counts, number of groups, groups as text
        and linked pairs of each; None where the tokens of one side do not spell the word."""
        spaced = [" " + w for w in words]
        left = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        a, b, ends, end = [], [], {}, 0
        for word, said, x, y in zip(words, map(str.encode, spaced), left, self.b.encode(words, num_threads=1)):
            x = x.ids
            if b"".join(map(self.bytes_a.get, x)) == said == b"".join(map(self.bytes_b.__getitem__, y)):
                a += x
                b += y
                end += len(said)
                ends[end] = word, len(x), len(y)
            else:
                self.known[word] = None
        # All new words are laid end to end, so that one intersection cuts them all.
        at_a = dict(zip(accumulate(map(self.sizes_a.__getitem__, a)), range(1, len(a) + 1)))
        at_b = dict(zip(accumulate(map(self.sizes_b.__getitem__, b)), range(1, len(b) + 1)))
        i = j = 0
        texts, pairs, groups = [], [], self.groups
        for end in sorted(at_a.keys() & at_b.keys()):
            to_a, to_b = at_a[end], at_b[end]
            key = (*a[i:to_a], -1, *b[j:to_b])
            found = groups.get(key)
            if found is None:
                found = groups[key] = self.group(a[i:to_a], b[j:to_b])
            i, j = to_a, to_b
            texts.append(found[0])
            pairs.append(found[1])
            if end in ends:
                word, n_a, n_b = ends[end]
                self.known[word] = n_a, n_b, len(texts), ";".join(texts), b"".join(pairs)
                texts, pairs = [], []
        self.held += sum(map(len, words))

    def documents(self, texts: list[str | None]) -> Iterator[tuple | None]:
        """For each text what ``learn`` finds for a word; None also for null and empty texts."""
        if self.held > REMEMBERED:
            self.known, self.before, self.groups, self.held = {}, self.known, {}, 0
        cut = [[] if not t else BETWEEN.split(t) if self.apart else [t] for t in texts]
        new = set().union(*cut).difference(self.known)
        seen = new & self.before.keys()
        self.known.update((w, self.before[w]) for w in seen)
        self.held += sum(map(len, seen))
        new = list(new - seen)
        for i in range(0, len(new), WORDS):
            self.learn(new[i:i + WORDS])
        for words in cut:
            parts = list(map(self.known.__getitem__, words))
            if not parts or None in parts:
                yield None
                continue
            n_a, n_b, n_groups, groups, pairs = zip(*parts)
            yield sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(pairs)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level, pieces)


def read_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                    pieces: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """Both vocabulary files of a folder, by default the one that TOKENIZER_DIR names. The
    caller's session sends them to the executors."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return a.read(), b.read()


def align(spark: SparkSession, text: Column, tokenizers: tuple[str, bytes], digest: bool = False) -> Column:
    """Struct of ``n_a``, ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``; its SHA-256
    with ``digest``), ``pairs`` (distinct linked pairs, the A id in the upper half) and
    ``times`` (how often each is linked).

    Null and empty texts, and those that the tokens of either side do not spell exactly, have
    no tokens: zeros, an empty ``groups`` and no pairs.
    """
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(tokenizers)

    @F.arrow_udf("struct<n_a:long,n_b:long,n_groups:long,groups:string,pairs:array<long>,times:array<int>>")
    def aligned(texts: pa.Array) -> pa.Array:
        counts, groups, pairs, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in texts_of(texts):
            for found in aligner(*sent.value).documents(part):
                n_a, n_b, n_groups, said, linked = found or (0, 0, 0, "", b"")
                counts.append((n_a, n_b, n_groups))
                groups.append(sha256(said.encode()).hexdigest() if digest and found else said)
                distinct, n = np.unique(np.frombuffer(linked, np.int64), return_counts=True)
                pairs.append(distinct)
                times.append(n)
        ends = pa.array(np.cumsum([len(p) for p in pairs]), pa.int32())
        columns = [*(pa.array([c[i] for c in counts], pa.int64()) for i in range(3)), pa.array(groups, pa.string()),
                   pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs))),
                   pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times).astype(np.int32)))]
        return pa.StructArray.from_arrays(columns, FIELDS)

    return aligned(text)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` and ``best``: how many links of the corpus hold each pair, and whether
    no other pair of its B token has more. ``aligned`` has ``pairs`` and ``times``."""
    pairs = (aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
             .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum(F.col("p.times").cast("long")).alias("n")))
    b = F.col("pair").bitwiseAND(F.lit((1 << SHIFT) - 1))
    most = pairs.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return pairs.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _weigh(spark: SparkSession, counts: pa.Table) -> Column:
    """Struct of the links that are their B token's best and of all links' counts, over the
    pairs in ``counts``."""
    order = np.argsort(counts["pair"].to_numpy())
    sent = spark.sparkContext.broadcast([counts[c].to_numpy()[order] for c in ("pair", "n", "best")])

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def weighed(pairs: pa.Array, times: pa.Array) -> pa.Array:
        known, n, best = sent.value
        ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        times = np.where(known[at] == pairs, times, 0)
        sums = [np.concatenate([[0], np.cumsum(times * of[at])]) for of in (best, n)]
        return pa.StructArray.from_arrays([pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums], ["n_best", "count_sum"])

    return weighed(F.col("pairs"), F.col("times"))


def align_documents(docs: DataFrame, tokenizers: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                    digest: bool = False, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (as
    ``align`` gives them), ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is as frequent in the corpus as any other of its B
    token, ``count_sum`` adds up the frequencies of all links. The pairs of two vocabularies are
    soon all seen, however large the corpus; their counts go to the workers in parts of
    ``pairs_at_once``. Rows with a null or repeated id are aligned like others; further columns
    are ignored.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(id_col).alias("doc_id"), align(spark, F.col(text_col), tokenizers, digest).alias("a"))
    rows = materialize(found.select("doc_id", "a.*"), "alignment")
    counts = materialize(pair_counts(rows), "pairs")
    parts = -(-counts.count() // pairs_at_once)
    part = F.pmod(F.xxhash64("pair"), F.lit(parts))
    weights = [_weigh(spark, counts.where(part == i).toArrow()) for i in range(parts)]
    weighed = rows.select("*", F.array(*weights).cast("array<struct<n_best:long,count_sum:long>>").alias("w"))
    none = F.lit(0).cast("long")
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "groups",
                          F.aggregate("times", none, lambda s, n: s + n).alias("n_links"),
                          F.aggregate("w.n_best", none, lambda s, n: s + n).alias("n_best"),
                          F.aggregate("w.count_sum", none, lambda s, n: s + n).alias("count_sum"))
