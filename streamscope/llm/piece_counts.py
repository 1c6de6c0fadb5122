"""Word-piece token counts in linear time, without building the pieces.

A word is split greedily into the longest pieces of a vocabulary. The vocabulary's trie gets a
failure link for every node: where no longer piece fits, the longest pieces of what has been
read are settled, and the link leads to the node of the rest. How many pieces a link settles
is stored with it, so counting reads every byte once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from streamscope.llm.byte_bpe import SPLIT_PATTERN, vocabulary
from streamscope.llm.portions import send_few_documents, texts_of

REMEMBERED = 1 << 18


class PieceCounter:
    """Counts pieces of words. Pieces that begin with a space begin a word."""

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}
        ends, parent = {0: False}, [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                child = self.next.setdefault(node << 8 | byte, len(parent))
                if child == len(parent):
                    parent.append((node, byte))
                node = child
            ends[node] = node > 0
        self.link: list[int] = [-1] * len(parent)
        self.settled = [0] * len(parent)
        depth = [0] * len(parent)
        for node in range(1, len(parent)):
            depth[node] = depth[parent[node][0]] + 1
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if ends.get(node):
                self.link[node], self.settled[node] = 0, 1
                continue
            above, byte = parent[node]
            at, n = self.link[above], self.settled[above]
            while at >= 0 and at << 8 | byte not in self.next:
                n += self.settled[at]
                at = self.link[at]
            self.link[node], self.settled[node] = (self.next[at << 8 | byte], n) if at >= 0 else (-1, 0)
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that no pieces make up is one unknown token."""
        node = n = 0
        for byte in b" " + word:
            while (child := self.next.get(node << 8 | byte)) is None:
                n += self.settled[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = child
        while node > 0:
            n += self.settled[node]
            node = self.link[node]
        return n if node == 0 else 1

    def total(self, text: str | None) -> int:
        """Pieces of all words of a text, between ASCII white space."""
        words = (text or "").encode().split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = set(words)
            self.known.update((w, self.count(w)) for w in new)
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> PieceCounter:
    return PieceCounter(vocabulary(ranks, SPLIT_PATTERN).tokens)


def piece_count(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Number of word pieces of a text column, with the tokens of a rank file as vocabulary;
    0 for null texts and texts without words."""
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = _counter(sent.value).total
        return pa.array([count(t) for part in texts_of(texts) for t in part], pa.int64())

    return counted(text)
