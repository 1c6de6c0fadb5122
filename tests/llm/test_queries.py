"""What the corpus jobs return, column by column, and how the pipeline's stages bear odd rows."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamscope.llm import queries
from tests.conftest import data_dir
from tests.llm.test_documents import PATTERNS, library, odd_documents, plain_simhash, plain_spans, ranks
from tests.llm.test_lexical_search import plain_search
from tests.llm.test_repeated_passages import plain_removal


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    return {r["doc_id"]: r["text"] for r in pq.read_table(data_dir("sf0.001") + "/documents.parquet").to_pylist()}


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_personal_data(spark, sf001, documents):
    got = by_id(queries.personal_data_spans(spark, sf001))
    assert got.keys() == documents.keys()
    for i, text in documents.items():
        spans = plain_spans(text or "")
        counts = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == counts
        written = [f"{list(PATTERNS)[k]}:{s}:{e}" for s, k, e in spans]
        assert got[i].base_sha256 == sha(",".join(written))
        assert set(written) <= set(got[i].spans.split(",") if got[i].spans else ())


def test_tokens(spark, sf001, documents, library):
    got = by_id(queries.encoded_documents(spark, sf001))
    for i, text in documents.items():
        ids = library.encode_ordinary(text or "")
        assert tuple(got[i])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(text or ""))


def test_fingerprints(spark, sf001, documents):
    got = by_id(queries.near_duplicate_documents(spark, sf001))
    prints = {i: plain_simhash(t) for i, t in documents.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert all(got[i].component_id == got[j].component_id for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)


def test_searches_and_removed_passages(spark, sf001, documents):
    items = [(r["item_id"], r["text"]) for r in pq.read_table(f"{sf001}/benchmark.parquet").to_pylist()]
    assert sorted(map(tuple, queries.benchmark_matches(spark, sf001).collect())) == sorted(plain_search(documents.items(), items))
    want = [(i, n, gone, sha(kept)) for i, n, gone, kept in plain_removal(list(documents.items()), 13)]
    assert sorted(map(tuple, queries.documents_without_repeats(spark, sf001).collect())) == sorted(want)


@pytest.mark.parametrize("job,folds,held,limit", [(queries.toxic_documents, 5, 0, 0.5), (queries.document_quality, 4, 2, 0.7)])
def test_folds_and_thresholds(spark, sf001, documents, job, folds, held, limit):
    got = by_id(job(spark, sf001))
    assert got.keys() == documents.keys()
    for i, row in got.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % folds == held)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= limit)


def test_shards(spark, sf001, documents):
    rows = by_id(queries.sharded_documents(spark, sf001))
    sizes = [sum(r.shard == s for r in rows.values()) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1 and {r.law for r in rows.values()} == {"rows"}
    for i, text in documents.items():
        raw = (text or "").encode()
        assert (rows[i].size, rows[i].text_crc32) == (len(raw) + 8, zlib.crc32(raw))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_bear_odd_and_empty_tables(spark, sf001, name, stage):
    odd = odd_documents(spark).withColumn("spans", F.lit("mine")).withColumn("component_id", F.lit(0))
    got = stage(spark, odd, sf001)
    if name != "tokens":
        assert got.columns == odd.columns
        assert got.where("spans != 'mine' or score != 'mine'").count() == 0
    kept = got.count()
    assert kept >= odd.count() if name in ("personal data", "mixture", "tokens") else 0 < kept <= odd.count()
    assert stage(spark, odd.limit(0), sf001).count() == 0
