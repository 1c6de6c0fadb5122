"""A training corpus from raw documents: toxic ones out, one of each group of near copies,
personal data masked, sources mixed to flatter weights, and texts encoded to tokens.

Each stage takes the session, the documents that the stage before it left, and the folder of
tables. ``run`` writes every stage's result under the checkpoint folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.llm import byte_bpe, mixing, personal_data, simhash, toxicity
from streamscope.llm.tables import free_name, read_corpus
from streamscope.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5; the scorer learns from the labels table."""
    machine = toxicity.train(toxicity.labelled_sentences(docs, read_corpus(spark, sf_dir, "labels")))
    return docs.where(toxicity.toxicity(spark, F.col("text"), machine) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or one without
    an id if none has any. Of repeated rows one stays."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), "key", "text", shingle_words=3, max_bits=2)
    own = free_name(docs, "_key")
    first = groups.select(F.col("component_id").alias(own)).distinct()
    return docs.withColumn(own, key).join(first, own).dropDuplicates([own]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    spans = free_name(docs, "_spans")
    found = personal_data.find_personal_data(docs, "text", spans)
    masked = found.withColumn("text", personal_data.mask(F.col("text"), F.col(spans))).drop(spans)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence: every document, those of small sources up to twice, in blocks
    that all hold the mixture."""
    own = free_name(docs, "_mix_")
    order = [own + "block", own + "order"]
    mixed = mixing.mix_sources(docs, prefix=own)
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``tokens`` and ``n_tokens`` of every document of the sequence."""
    ids = byte_bpe.encode(spark, F.col("text"), byte_bpe.read_ranks())
    return docs.select("doc_id", "source", ids.alias("tokens")).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
