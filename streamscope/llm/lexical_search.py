"""Ranked search for short texts (items) by the words that documents share with them.

A document's score for an item adds up, over the item's terms, the term's rarity times its
saturating frequency in the document, damped for long documents. All terms are whole numbers, so
ties are real ties.

The search is dual-tree: items and documents each form a hierarchy of halves, in which a node
holds the largest value of every coordinate below it. The product of two nodes' maxima bounds
all scores between them; where it stays below the weakest kth score of the node's items,
the whole batch of pairs is skipped. Nothing that could enter a ranking is ever left out.

Every task searches its documents for all items of a block and hands on ``k`` documents an item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.llm.portions import send_few_documents, texts_of
from streamscope.session import materialize

#: Percent by which a document's length damps its frequencies.
DAMPING = 75
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Rows of a leaf of the item and of the document hierarchy.
ITEM_LEAF, DOCUMENT_LEAF = 8, 32
#: Numbers in a matrix of documents, and items and characters of a block.
CELLS = 1 << 22
ITEMS, CHARACTERS = 1000, 1 << 20
#: Stands for a null document id, which comes last among equal scores.
NO_ID = 2**63 - 1


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, only A-Z in lower case."""
    return (text or "").encode().translate(LETTERS).split()


def rarity(documents: int, with_term: int) -> int:
    return floor(1000 * log((2 * documents + 2) / (2 * with_term + 1)))


class Node:
    """Rows ``start`` to ``end`` of a matrix in its hierarchy's order."""

    def __init__(self, rows: np.ndarray, start: int, leaf: int):
        self.start, self.end, self.halves = start, start + len(rows), ()
        if len(rows) > leaf:
            half = len(rows) // 2
            self.halves = Node(rows[:half], start, leaf), Node(rows[half:], start + half, leaf)
            self.most = np.maximum(self.halves[0].most, self.halves[1].most)
        else:
            self.most = rows.max(axis=0)


def similar_order(rows: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which each half, quarter and so on holds rows that are like each other: a
    part is ordered by whether its rows are nearer to one or to the other of two unlike rows."""
    length = np.sqrt((rows * rows).sum(axis=1, dtype=float))
    unit = rows / np.maximum(length, 1)[:, None]
    order, parts = np.arange(len(rows)), [(0, len(rows))]
    while parts:
        start, end = parts.pop()
        if end - start <= leaf:
            continue
        part = unit[order[start:end]]
        one = part[np.argmin(part @ part[0])]
        other = part[np.argmin(part @ one)]
        order[start:end] = order[start:end][np.argsort(part @ (one - other), kind="stable")]
        half = start + (end - start) // 2
        parts += [(start, half), (half, end)]
    return order


class Rankings:
    """The best ``k`` documents so far of every item."""

    def __init__(self, items: np.ndarray, k: int):
        self.order = similar_order(items, ITEM_LEAF)
        self.items, self.k = items[self.order], k
        self.top = Node(self.items, 0, ITEM_LEAF)
        self.scores = np.zeros((len(items), k), items.dtype)
        self.ids = np.full((len(items), k), NO_ID)

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Search some documents, given as rows of term frequencies."""
        order = similar_order(documents, DOCUMENT_LEAF)
        documents, ids = documents[order], ids[order]
        waiting = [(self.top, Node(documents, 0, DOCUMENT_LEAF))]
        while waiting:
            items, docs = waiting.pop()
            bound = items.most @ docs.most
            if bound <= 0 or bound < self.scores[items.start:items.end, -1].min():
                continue
            if items.halves or docs.halves:
                pairs = [(i, d) for i in items.halves or (items,) for d in docs.halves or (docs,)]
                waiting += sorted(pairs, key=lambda p: p[0].most @ p[1].most)  # the most promising pair comes next
                continue
            scores = self.items[items.start:items.end] @ documents[docs.start:docs.end].T
            for item, found in enumerate(scores, items.start):
                good = np.flatnonzero((found > 0) & (found >= self.scores[item, -1]))
                if len(good):
                    self._merge(item, found[good], ids[docs.start:docs.end][good])

    def _merge(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        best = np.lexsort([ids, -scores])[:self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        """``item`` (its row as given), ``doc_id`` and ``score`` of all that was found."""
        item, at = np.nonzero(self.scores > 0)
        ids = self.ids[item, at]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.order[item].astype(np.int32)), pa.array(ids, mask=ids == NO_ID),
             pa.array(self.scores[item, at].astype(np.int64))], ["item", "doc_id", "score"])


def _count_terms(docs: DataFrame, id_col: str, text_col: str, places: dict[bytes, int]) -> DataFrame:
    """Of documents with terms: ``doc_id``, ``n`` (all terms), ``terms`` (places of those that
    items have) and ``times``."""
    spark = docs.sparkSession
    send_few_documents(spark)
    sent = spark.sparkContext.broadcast(places)

    @F.arrow_udf("struct<n:long,terms:array<int>,times:array<long>>")
    def counted(texts: pa.Array) -> pa.Array:
        place, sizes, found = sent.value.get, [], []
        for said in (terms(t) for part in texts_of(texts) for t in part):
            sizes.append(len(said))
            found.append(Counter(map(place, said)))
            found[-1].pop(None, None)
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array([x for c in found for x in of(c)], kind))
                 for of, kind in ((Counter.keys, pa.int32()), (Counter.values, pa.int64()))]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "times"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), counted(F.col(text_col)).alias("c"))
    return materialize(rows.select("doc_id", "c.*").where("n > 0"), "terms")


def _search_block(docs: DataFrame, texts: list[str], k: int, id_col: str, text_col: str) -> DataFrame | None:
    """``item`` (position in ``texts``), ``doc_id`` and ``score``: ``k`` or more of each item,
    with all of its best among them."""
    spark, said = docs.sparkSession, [Counter(terms(t)) for t in texts]
    places = {t: i for i, t in enumerate(sorted(set().union(*said)))}
    if not places:
        return None
    counted = _count_terms(docs, id_col, text_col, places)
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    # One row for each term of the block.
    having = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([rarity(documents, having.get(i, 0)) for i in range(len(places))], np.int64)
    items = np.zeros((len(texts), len(places)), np.int64)
    for row, found in enumerate(said):
        items[row, [places[t] for t in found]] = list(found.values())
    items *= weights
    # Doubles hold whole numbers up to 2**53; frequencies stay below a million.
    items = items.astype(float) if items.sum(axis=1).max() < 2**53 // 10**6 else items
    sent = spark.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Rankings(sent.value, k)
        width = best.items.shape[1]
        step = max(DOCUMENT_LEAF, CELLS // width)
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            n, sizes = batch["n"].to_numpy(), batch["terms"].value_lengths().to_numpy()
            times = batch["times"].flatten().to_numpy()
            damped = np.repeat(100 - DAMPING + DAMPING * n * documents // length, sizes)
            rows = np.zeros((len(n), width), best.items.dtype)
            rows[np.repeat(np.arange(len(n)), sizes), batch["terms"].flatten().to_numpy()] = (
                10**9 * times // (1000 * times + 8 * damped))
            best.add(rows, batch["doc_id"].fill_null(NO_ID).to_numpy())
        yield best.rows()

    return counted.where(F.size("terms") > 0).mapInArrow(search, "item int, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, a bounded number at a time."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if len(ids) == ITEMS or size > CHARACTERS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` documents with the
    highest scores above 0 for each item, equal ones by id.

    Items come in blocks, and each block searches all documents. Null and empty texts have no
    terms: such items find nothing, and such documents are not counted. Repeated item rows count
    once; an id given to several texts gets a ranking for each of them. Every row of ``docs`` is
    a document of its own, also with a repeated or null id. Ids of documents are whole numbers.
    """
    spark: SparkSession = docs.sparkSession
    kind = items.schema[item_id].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    texts = items.select(F.col(item_id), F.col(item_text)).where(F.col(item_text).isNotNull()).distinct()
    for ids, said in _blocks(texts):
        block = _search_block(docs, said, k, id_col, text_col)
        if block is not None:
            names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind}")
            best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            ranked = block.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
