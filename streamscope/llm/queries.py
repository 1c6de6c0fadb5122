"""The corpus jobs: each applies one operator to a whole table of a folder.

Every function takes the session and the folder of tables and returns one row per document or
vector (searches: per query and neighbour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.llm import (
    byte_bpe, embedding_duplicates, lexical_search, mixing, neighbours, personal_data, piece_counts, quality,
    repeated_passages, sharding, simhash, token_alignment, toxicity,
)
from streamscope.llm.tables import read_corpus
from streamscope.session import materialize


def fold(folds: int) -> Column:
    """The fold of a document: a checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted``: how toxic each document is, learned
    from the labels of four of five folds."""
    docs, held_out = read_corpus(spark, folder, "documents"), F.coalesce(fold(5) == 0, F.lit(False))
    labels = read_corpus(spark, folder, "labels").where(~held_out)
    machine = toxicity.train(toxicity.labelled_sentences(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many e-mail addresses, IP addresses, card and phone numbers match
    exactly, a digest of where, and all spans including those that were learned."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    found = materialize(personal_data.with_candidates(docs, "text", "found").drop("text"), "spans")
    spans = personal_data.keep_accepted(F.col("found"), personal_data.learn(found, "found"))
    base = F.filter("found", lambda c: c.base)
    counts = [personal_data.count_of(base, kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(base), 256).alias("base_sha256"),
                        personal_data.written(spans).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``: groups of documents whose fingerprints
    over three-word shingles are linked by two bits or fewer."""
    return simhash.near_duplicates(read_corpus(spark, folder, "documents"), shingle_words=3, max_bits=2)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept``: embeddings of one label with a
    cosine of 0.98 or more."""
    return embedding_duplicates.near_duplicates(read_corpus(spark, folder, "embeddings"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: for one vector in twenty, the 20 others
    with the largest inner product."""
    return neighbours.nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the token ids and of the bytes they decode to."""
    checked = byte_bpe.encode_and_check(spark, F.col("text"), byte_bpe.read_ranks(ranks_path))
    return read_corpus(spark, folder, "documents").select("doc_id", checked.alias("c")).select("doc_id", "c.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``source``, ``words``, ``pass``, ``block``, ``order``: the training sequence
    of a flattened mixture in which no source is used more than twice."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, prefix="mix_")
    return mixed.select("doc_id", "source", *[F.col(f"mix_{c}").alias(c) for c in ("words", "pass", "block", "order")])


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``:
    shards of equal row counts that all hold the mixture of sources."""
    placed = sharding.stratified_shards(read_corpus(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted``: how good each document is, learned
    from the labels of three of four folds."""
    docs, held_out = read_corpus(spark, folder, "documents"), F.coalesce(fold(4) == 2, F.lit(False))
    labels = read_corpus(spark, folder, "labels").where(~held_out)
    model = quality.train(*quality.labelled_statistics(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_piece_counts(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_pieces``: word pieces of each document."""
    count = piece_counts.piece_count(spark, F.col("text"), byte_bpe.read_ranks(ranks_path))
    return read_corpus(spark, folder, "documents").select("doc_id", count.alias("n_pieces"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of a byte-level and a word-piece vocabulary lie over each
    other: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and a digest of
    the groups."""
    aligned = token_alignment.align_documents(read_corpus(spark, folder, "documents"),
                                              token_alignment.read_tokenizers(tokenizers), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ten documents that share most with each
    benchmark item, to find contaminated ones."""
    return lexical_search.search(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and a digest of the words that stay once passages of 13
    words or more that a document with a smaller id has are removed."""
    kept = repeated_passages.remove_repeated(read_corpus(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
