"""Byte-level BPE encoding and decoding with padded matrices.

A batch's distinct pieces (the matches of the split pattern) are put into matrices of
similar length, one row per piece and one column per byte. In each round every row merges
its leftmost pair of minimum rank; the token to its right is then cut out of the row, so
the matrix gets one column narrower, and rows without a mergeable pair leave. Pair ranks
come from a hash table over the vocabulary's pairs. Pieces of over ``MAX_COLUMNS`` bytes,
for which rows of a matrix would cost the square of their length, are merged with a heap in
the same order.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from streamscope.llm.portions import numbers_of, send_few_documents, texts_of

#: The pre-tokenization pattern that belongs to the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.int32(2**31 - 1)
PAD = -1
MAX_COLUMNS = 256
#: Rows of a matrix, and characters of the pieces whose tokens a worker remembers.
MAX_ROWS = 1 << 12
REMEMBERED = 1 << 21


class PairRanks:
    """Ranks of token pairs: open addressing in two numpy arrays, probed for whole matrices."""

    def __init__(self, tokens: dict[bytes, int]):
        pairs = {(tokens[t[:i]] << 32 | tokens[t[i:]]): rank for t, rank in tokens.items()
                 for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # the last of those that want a slot has it
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], self._next(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_PAIR`` where the vocabulary has none."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        out = self.ranks[slots]
        found = self.keys[slots]
        wrong = found != keys
        out[wrong] = NO_PAIR
        open_ = np.nonzero(wrong & (found != -1) & (keys != -2))
        keys, slots = keys[open_], slots[open_]
        while len(keys):
            slots = self._next(slots)
            found = self.keys[slots]
            hit = found == keys
            out[tuple(x[hit] for x in open_)] = self.ranks[slots[hit]]
            go = ~hit & (found != -1)
            open_, keys, slots = tuple(x[go] for x in open_), keys[go], slots[go]
        return out


class Vocabulary:
    """A rank file's tokens with what encoding and decoding need."""

    def __init__(self, ranks: bytes, pattern: str):
        self.tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines()) if t}
        self.bytes_of = {r: t for t, r in self.tokens.items()}
        self.first = np.array([self.tokens[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairRanks(self.tokens)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.held = 0

    def merge_matrix(self, ids: np.ndarray) -> list[np.ndarray]:
        """Tokens of each row of a padded matrix of single-byte tokens."""
        out: list = [None] * len(ids)
        row = np.arange(len(ids))
        ranks = self.pairs.of(ids[:, :-1], ids[:, 1:])
        while len(row):
            if ranks.shape[1]:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(row)), at]
                go = best != NO_PAIR
            else:
                go = np.zeros(len(row), bool)
            if not go.all():
                for r, tokens in zip(row[~go], ids[~go]):
                    out[r] = tokens[tokens != PAD]
                row, ids, ranks = row[go], ids[go], ranks[go]
                if not len(row):
                    break
                at, best = at[go], best[go]
            n, width = ids.shape
            each = np.arange(n)
            ids[each, at] = best
            keep = np.ones((n, width), bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            for shift in (-1, 0):  # the pairs that end and begin with the new token
                near = at + shift
                ok = (near >= 0) & (near < width - 2)
                r, c = each[ok], near[ok]
                ranks[r, c] = self.pairs.of(ids[r, c], ids[r, c + 1])
        return out

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Tokens of one long piece: the same merges, next one taken from a heap."""
        ids = self.first[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.of(ids[:-1], ids[1:])
        n, ids = len(ids), ids.tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(int(r), int(i), ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != NO_PAIR]
        heapq.heapify(heap)
        text = self.bytes_of
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else n
                if b < n and (r := self.tokens.get(text[ids[a]] + text[ids[b]])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([t for t in ids if t is not None], np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not remembered yet, in matrices of similar width."""
        self.held += sum(map(len, pieces))
        raw = sorted(((p.encode(), p) for p in pieces), key=lambda x: len(x[0]))
        start = 0
        while start < len(raw):
            shortest = len(raw[start][0])
            if shortest > MAX_COLUMNS:
                self.known[raw[start][1]] = self.merge_long(raw[start][0]).tobytes()
                start += 1
                continue
            widest = min(MAX_COLUMNS, shortest + max(1, shortest // 4))
            end = start
            while end < len(raw) and end - start < MAX_ROWS and len(raw[end][0]) <= widest:
                end += 1
            rows = [r for r, _ in raw[start:end]]
            width = len(rows[-1])
            flat = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(-1, width)
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            ids = np.where(np.arange(width) < sizes[:, None], self.first[flat], np.int32(PAD))
            for (_, piece), tokens in zip(raw[start:end], self.merge_matrix(ids)):
                self.known[piece] = tokens.tobytes()
            start = end

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        split = [self.split(text or "") for text in texts]
        self.learn(set().union(*split).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in split]


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(ranks, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file (base64 token and rank per line); ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names by default. The caller's session sends it to the executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of a text column, each match of ``pattern`` encoded by
    itself and no special tokens; a null or empty text has none."""
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = vocabulary(sent.value, pattern)
        rows = [ids for part in texts_of(texts) for ids in coder.encode(part)]
        ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    return encoded(text)


def encode_and_check(spark: SparkSession, text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the bytes they decode to), from one encoding of each text."""
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def checked(texts: pa.Array) -> pa.Array:
        coder, rows = vocabulary(sent.value, pattern), []
        for part in texts_of(texts):
            for ids in map(np.ndarray.tolist, coder.encode(part)):
                said, back = " ".join(map(str, ids)), b"".join(map(coder.bytes_of.__getitem__, ids))
                rows.append((len(ids), sha256(said.encode()).hexdigest(), sha256(back).hexdigest()))
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return checked(text)


def decode(spark: SparkSession, ids: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that a column of token ids stands for; null and empty arrays give none."""
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(tokens: pa.Array) -> pa.Array:
        of = vocabulary(sent.value, pattern).bytes_of.__getitem__
        return pa.array([b"".join(map(of, ids)) for ids in numbers_of(tokens)], pa.binary())

    return decoded(ids)
