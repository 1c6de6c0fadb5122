"""Removal of passages that an earlier document already has.

A word goes if some window of ``window`` consecutive words over it also stands in a document
with a smaller id. Whether it does is read from suffix automata: they hold reference passages
and tell, for every place of a streamed passage, the longest match that ends there and the
earliest document that has its last ``window`` words.

One automaton of everything would not fit anywhere, so references are cut into shards that need
no others. Every window is known by an anchor, the three words in it with the smallest hash;
equal windows have equal anchors. Only anchors that several documents share can belong to
repeated windows, and only the passages around them are compared, each distinct one once.
Around a very common anchor passages can be all different; there every window is an own passage.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscope.llm.portions import send_few_documents, texts_of
from streamscope.session import materialize

#: Words of an anchor.
GRAM = 3
#: An anchor in more documents than this is very common.
COMMON = 10_000
#: Words of an automaton, as long as its last anchor's passages allow.
SHARD = 100_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All word sequences of some passages, each with the smallest id of a passage that has it."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [2**63 - 1]

    def _state(self, length: int, moves: dict[bytes, int], link: int, first: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def add(self, words: list[bytes], first: int) -> None:
        """Add a passage whose smallest id is ``first``; passages come by ascending ids."""
        nexts, links, lengths, firsts = self.next, self.link, self.length, self.first
        last = 0
        for word in words:
            if word in nexts[last]:
                last = self._split(last, word)
                continue
            # Most words are new here, so this does without a call for each.
            new, p = len(nexts), last
            nexts.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            firsts.append(first)
            while p >= 0 and word not in nexts[p]:
                nexts[p][word] = new
                p = links[p]
            if p >= 0:
                links[new] = self._split(p, word)
            last = new

    def _split(self, p: int, word: bytes) -> int:
        """The state of the sequence of ``p`` and ``word`` alone, apart from longer ones."""
        q = self.next[p][word]
        if self.length[q] > self.length[p] + 1:
            copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q], self.first[q])
            self.link[q] = copy
            while p >= 0 and self.next[p].get(word) == q:
                self.next[p][word] = copy
                p = self.link[p]
            q = copy
        return q

    def firsts(self, words: list[bytes], window: int) -> list[int]:
        """For each window of a passage the smallest id that has it; no id is the largest number."""
        nexts, links, lengths, firsts = self.next, self.link, self.length, self.first
        state, size, out = 0, 0, []
        for i, word in enumerate(words, 1):
            while state and word not in nexts[state]:
                state = links[state]
                size = lengths[state]
            if word in nexts[state]:
                state, size = nexts[state][word], size + 1
            # Longer matches than a window have fewer owners.
            while state and lengths[links[state]] >= window:
                state = links[state]
                size = lengths[state]
            if i >= window:
                out.append(firsts[state] if size >= window else 2**63 - 1)
        return out


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor: its place and its hash."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    grams = hashes[:len(words) - GRAM + 1].copy()
    for i in range(1, GRAM):
        grams = (grams ^ grams >> np.uint64(29)) * MIX + hashes[i:len(words) - GRAM + 1 + i]
    # 48 bits keep anchors apart in petabytes of text, and compress better than 64.
    grams = (grams ^ grams >> np.uint64(32)) * MIX >> np.uint64(16)
    width = window - GRAM + 1
    place = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1) + np.arange(len(words) - window + 1)
    return place, grams[place].view(np.int64)


def _anchors_of(text: Column, window: int) -> Column:
    @F.arrow_udf("array<long>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [np.unique(anchors((t or "").encode().split(), window)[1]) for part in texts_of(texts) for t in part]
        ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))

    return found(text)


def _passages(text: Column, shared: Column, common: Column, window: int) -> Column:
    """The passages around shared anchors: ``anchor``, ``start``, ``said`` and ``common``. An anchor's
    windows make one passage, those of a common anchor one each, which is then its own anchor."""

    @F.arrow_udf("array<struct<anchor:long,start:int,said:string,common:boolean>>")
    def found(texts: pa.Array, shared: pa.Array, common: pa.Array) -> pa.Array:
        ends, keys, starts, said, alone = [0], [], [], [], []
        for text, known, often in zip(texts, shared, common):
            if not (known.is_valid and text.is_valid):
                ends.append(len(keys))
                continue
            words = text.as_py().encode().split()
            place, anchor = anchors(words, window)
            often = np.isin(anchor, often.values.to_numpy()) if len(often) else np.zeros(len(anchor), bool)
            first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | often)
            last = np.append(first[1:], len(place))[:len(first)] - 1
            keep = np.isin(anchor[first], known.values.to_numpy())
            for a, b in zip(first[keep].tolist(), last[keep].tolist()):
                said.append(b" ".join(words[a:b + window]))
                keys.append(hash_of(said[-1]) if often[a] else anchor[a])
                starts.append(a)
                alone.append(bool(often[a]))
            ends.append(len(keys))
        rows = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int32()),
                                           pa.array(said, pa.binary()).cast(pa.string()), pa.array(alone, pa.bool_())],
                                          ["anchor", "start", "said", "common"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return found(text, shared, common)


def hash_of(said: bytes) -> int:
    return int.from_bytes(sha256(said).digest()[:8], signed=True)


def _compare(window: int):
    """Search each passage in the automaton of the passages with its anchor."""

    def answers(shard: dict[str, int]) -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        words = {said: said.encode().split() for said in shard}
        gc.disable()  # an automaton is very many small dicts without cycles, which it would visit again and again
        try:
            for said, first in sorted(shard.items(), key=lambda x: x[1]):
                automaton.add(words[said], first)
            firsts = [automaton.firsts(w, window) for w in words.values()]
        finally:
            gc.enable()
        return pa.RecordBatch.from_arrays([pa.array(shard, pa.string()), pa.array(firsts, pa.list_(pa.int64()))],
                                          ["said", "firsts"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, anchor = {}, 0, None
        for batch in batches:
            for at, said, first in zip(*(batch[c].to_pylist() for c in ("anchor", "said", "first"))):
                if size > SHARD and at != anchor:
                    yield answers(shard)
                    shard, size = {}, 0
                anchor = at
                if said not in shard:
                    size += said.count(" ") + 1
                shard[said] = min(first, shard.get(said, first))
        if shard:
            yield answers(shard)

    return work


def _kept(text: Column, starts: Column, window: int) -> Column:
    """Word count, removed words and the words that stay, without those in windows at ``starts``."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def kept(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, at in zip(texts, starts):
            words = (text.as_py() or "").encode().split()
            cover = np.zeros(len(words) + 1, np.int64)
            if at.is_valid:
                at = at.values.to_numpy()
                np.add.at(cover, at, 1)
                np.add.at(cover, at + window, -1)
            stay = np.cumsum(cover)[:-1] == 0
            rows.append((len(words), len(words) - int(stay.sum()), b" ".join(w for w, s in zip(words, stay.tolist()) if s)))
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    return kept(text, starts)


def _shared_anchors(texts: DataFrame, window: int, common: int) -> DataFrame:
    """``doc_id``, ``shared`` (anchors of a document that others have too) and ``common`` (the very
    common ones among them)."""
    held = texts.select("doc_id", F.explode(_anchors_of(F.col("text"), window)).alias("anchor"))
    often = held.groupBy("anchor").count().where("count > 1")
    return materialize(held.join(often, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("shared"),
        F.collect_set(F.when(F.col("count") > common, F.col("anchor"))).alias("common")), "anchors")


def _repeated_starts(passages: DataFrame, window: int) -> DataFrame:
    """``passages(doc_id, own, anchor, start, said)`` -> per ``doc_id`` the array ``repeated`` of
    ``own`` and ``starts``: where that text has windows that an earlier document has."""
    # All passages of a common anchor are equal, so its earliest is enough and is found before the
    # exchange. The others have few enough owners to come together as they are.
    owner = F.struct(F.col("doc_id").alias("first"), "said")
    groups = passages.groupBy("anchor").agg(F.collect_list(F.when(~F.col("common"), owner)).alias("rare"),
                                            F.min(F.when(F.col("common"), owner)).alias("often"))
    firsts = (groups.select("anchor", F.inline(F.concat("rare", F.array_compact(F.array("often")))))
              .mapInArrow(_compare(window), "said string, firsts array<long>")
              .select(F.xxhash64("said").alias("passage"), "firsts"))
    earlier = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("start") + i)), F.isnotnull)
    return (passages.select("doc_id", "own", "start", F.xxhash64("said").alias("passage")).join(firsts, "passage")
            .select("doc_id", F.struct("own", earlier.alias("starts")).alias("r")).where(F.size("r.starts") > 0)
            .groupBy("doc_id").agg(F.collect_set("r").alias("repeated")))


def remove_repeated(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                    common: int = COMMON) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    that stay, joined by one space.

    Words are what stands between ASCII white space. Windows are judged on the texts as given, not
    on what is left. Ids are whole numbers. A document without an id has no place in the order: it
    loses nothing and takes nothing from others. Rows with one id do not take from each other.
    Null and blank texts have no words; further columns are ignored.
    """
    if window < GRAM:
        raise ValueError(f"a window has at least {GRAM} words")
    send_few_documents(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = texts.where("doc_id is not null")
    # All joins deal the same rows out by id, so Spark does it once.
    anchored = named.join(_shared_anchors(named, window, common), "doc_id", "left")
    passages = anchored.select("doc_id", F.xxhash64("text").alias("own"), F.explode(
        _passages(F.col("text"), F.col("shared"), F.col("common"), window)).alias("p")).select("doc_id", "own", "p.*")
    found = named.join(_repeated_starts(passages, window), "doc_id", "left")
    own = F.filter("repeated", lambda r: r.own == F.xxhash64("text"))
    starts = F.flatten(F.transform(own, lambda r: r.starts))
    nameless = texts.where("doc_id is null").withColumn("starts", F.lit(None).cast("array<int>"))
    return (nameless.unionByName(found.select("doc_id", "text", starts.alias("starts")))
            .select("doc_id", _kept(F.col("text"), F.col("starts"), window).alias("k")).select("doc_id", "k.*"))
