"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, bit by bit, the majority of its shingles' hashes.
Two documents are linked when their fingerprints differ in at most ``max_bits`` bits.

Candidates come from covering masks: each of the 64 bit positions carries a non-zero vector
of ``max_bits + 1`` bits, and for every non-zero vector there is a table that keeps the
positions whose vector has an odd overlap with it. However ``max_bits`` differing positions
are placed, some table ignores all of them, so no pair within the radius is ever missed.

Candidates are checked exactly without listing pairs: a fingerprint is sent to every point
one bit away, and two fingerprints within two bits share such a point. At most 65
fingerprints can meet in one point, so a huge group of near copies costs work in proportion
to its size, not to its square. Equal fingerprints are merged before any of this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscope.llm.portions import send_few_documents, texts_of
from streamscope.operators.components import connected_components
from streamscope.session import materialize

BITS = 64
SEED = 42
#: Shingle hashes whose bits are counted at once.
BLOCK = 1 << 14


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, unsigned: A-Z in lower case, words between ASCII white
    space, shingles of ``shingle_words`` words with repeats (a shorter text is one
    shingle); 0 without any word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, BLOCK):
        block = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit number; a null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t, shingle_words) for part in texts_of(texts) for t in part], np.uint64)
        return pa.array(values.view(np.int64))

    return hashed(text)


def covering_masks(max_bits: int) -> list[int]:
    """One mask per table; any ``max_bits`` positions are all outside at least one of them."""
    vectors = range(1, 2 ** (max_bits + 1))
    return [sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(n: int) -> int:
    return n - (1 << BITS) if n >> (BITS - 1) else n


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints(fp)``, distinct -> ``(src, dst)``: true links that join all fingerprints
    which a chain of links joins."""
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for t, m in enumerate(covering_masks(max_bits))])
    hashed = prints.select("fp", F.explode(tables).alias("b")).select("fp", "b.*")
    shared = hashed.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = hashed.join(shared, ["t", "key"]).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    met = (candidates.select("fp", F.explode(flips).alias("flip"))
           .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
           .agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1))
    # With a radius of one, only the fingerprint in the point itself is near enough to all.
    hub = F.array_min("near") if max_bits == 2 else F.when(F.array_contains("near", F.col("point")), F.col("point"))
    return met.select(hub.alias("src"), F.explode("near").alias("dst")).where("src is not null and src != dst")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links reach from it, itself included.

    ``max_bits`` is 0, 1 or 2. Ids may be of any orderable type. Null and blank texts have
    fingerprint zero and are linked like any other. Documents with a null id keep their row
    and link others; they name a component (null) only if no member has an id. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    send_few_documents(docs.sparkSession)
    hashed = materialize(docs.select(F.col(id_col).alias("doc_id"),
                                     fingerprint(F.col(text_col), shingle_words).alias("fp")), "simhash")
    prints = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    if max_bits:
        groups = connected_components(prints.select(F.col("fp").alias("v")), _links(prints.select("fp"), max_bits))
        member = prints.join(groups.withColumnRenamed("v", "fp"), "fp")
        named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
        prints = member.join(named, "component").select("fp", "component_id")
    else:
        prints = prints.withColumnRenamed("first_id", "component_id")
    return hashed.join(prints, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                                            "component_id")
