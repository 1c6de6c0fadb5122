"""Operators on texts, against plain re-computations over rows made up for these tests."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from streamscope.llm import byte_bpe, mixing, personal_data, piece_counts, quality, sharding, simhash, toxicity

WORDS = "alpha beta gamma delta river stone house green seven cloud paper".split()
ODD = [None, "", " \n\t ", "a", "A B", "é ü ñ 漢字", " \x85 x\x1cy", "word " * 3000, "x" * 3000, "🙂" * 40, "don't we'll 12 34"]


def texts(n, seed=1, size=30):
    r = random.Random(seed)
    return [" ".join(r.choice(WORDS) for _ in range(r.randrange(3, size))) for _ in range(n)]


def table(spark, rows, schema="doc_id long, text string, source string"):
    return spark.createDataFrame(rows, schema)


def odd_documents(spark):
    """Odd texts, repeated rows, null ids and sources, and a column named like results are."""
    rows = [(i, t, "s") for i, t in enumerate(ODD)] + [(3, "a", "s")] * 2 + [(None, "a", None), (None, None, None)]
    return table(spark, rows).withColumn("score", F.lit("mine")).withColumn("fp", F.lit(1))


def components(items, linked):
    root = list(range(len(items)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(items):
            for j, b in enumerate(items):
                if root[j] < root[i] and linked(a, b):
                    root[i], changed = root[j], True
    return root


# -- near copies ---------------------------------------------------------------------


def plain_simhash(text, k=3):
    words = re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_covering_masks_miss_no_pair():
    for bits in (1, 2):
        masks = simhash.covering_masks(bits)
        places = range(64)
        pairs = [(i, j) for i in places for j in places] if bits == 2 else [(i, i) for i in places]
        assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i, j in pairs)


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_equal_all_pairs(spark, bits):
    r = random.Random(bits)
    prints = set()
    for _ in range(12):  # walks of few bits make chains that no single pair shows
        p = r.getrandbits(64)
        for _ in range(12):
            prints.add(p)
            for _ in range(r.randrange(1, 4)):
                p ^= 1 << r.randrange(64)
    prints = sorted(prints)
    frame = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    from streamscope.operators.components import connected_components
    groups = connected_components(frame.withColumnRenamed("fp", "v"), simhash._links(frame, bits)) if bits else None
    if groups is None:
        return
    got = {r.v % 2**64: r.component for r in groups.collect()}
    want = components(prints, lambda a, b: (a ^ b).bit_count() <= bits)
    assert len(set(got.values())) == len(set(want))
    assert len({(got[p], w) for p, w in zip(prints, want)}) == len(set(want))


def test_near_copies(spark):
    long = texts(1, 5, 400)[0] + " end" * 30
    rows = list(enumerate([*texts(60), long, long + " tail", *ODD, "a", None]))
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, [(*r, "s") for r in rows])).collect()}
    prints = [plain_simhash(t) for _, t in rows]
    assert [got[i].fingerprint for i, _ in rows] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i, _ in rows] == components(prints, lambda a, b: (a ^ b).bit_count() <= 2)


def test_near_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = simhash.near_duplicates(docs)
    assert got.count() == docs.count()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


# -- tokens --------------------------------------------------------------------------


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


def noise(n, seed=2):
    r = random.Random(seed)
    return ["".join(r.choice("aabcdeehiorst  .,'#\n\t1éß漢🙂") for _ in range(r.randrange(80))) for _ in range(n)]


def test_tokens_equal_the_library_and_decode_back(spark, ranks, library):
    given = [*ODD, *texts(50), *noise(1500), "".join(noise(40, 3)).replace(" ", ""), "ab" * 700 + "the" * 300, " " * 900]
    docs = table(spark, [(i, t, None) for i, t in enumerate(given)])
    ids = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decode(spark, F.col("ids"), ranks)).collect():
        text = given[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.back).decode() == text
    assert ids.limit(0).count() == 0


def greedy_pieces(word, pieces):
    rest, n = b" " + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
        if not size:
            return 1
        rest, n = rest[size:], n + 1
    return n


def test_piece_counts_equal_greedy_longest_match(spark, ranks):
    pieces = byte_bpe.vocabulary(ranks, byte_bpe.SPLIT_PATTERN).tokens
    given = [*ODD[:7], *texts(20), *noise(400)]
    docs = table(spark, [(i, t, None) for i, t in enumerate(given)])
    for row in docs.select("doc_id", piece_counts.piece_count(spark, F.col("text"), ranks).alias("n")).collect():
        assert row.n == sum(greedy_pieces(w, pieces) for w in (given[row.doc_id] or "").encode().split())


def test_piece_counts_of_a_small_vocabulary():
    pieces = [b" ab", b" a", b" ", b"b", b"bc", b"cd", b"abcde", b"c", b" abcx", b"dd"]
    counter = piece_counts.PieceCounter(pieces)
    r = random.Random(4)
    for word in {"".join(r.choice("abcdex") for _ in range(r.randrange(1, 9))).encode() for _ in range(3000)}:
        assert counter.count(word) == greedy_pieces(word, set(pieces)), word


# -- personal data -------------------------------------------------------------------

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: max(map(int, m[0].split("."))) <= 255,
                    "card": lambda: 14 <= len(digits) <= 19 and personal_data.luhn(digits),
                    "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_exact_spans_equal_plain_patterns():
    r = random.Random(5)
    parts = ["1.2.3.4", "+1 (555) 123-4567", "4111111111111111", "4111-1111 11111111", "a@b.co", "300.1.1.1", "12", "+", "-", "é"]
    given = ["".join(r.choice("a1@.2+- ()5_%9é") for _ in range(r.randrange(60))) for _ in range(8000)]
    given += [r.choice([" ", "", "."]).join(r.choice(parts) for _ in range(9)) for _ in range(3000)]
    for text in given:
        assert personal_data.exact_spans(text)[0] == plain_spans(text), text


def test_added_spans_and_masking(spark):
    # Made-up numbers and addresses. Card numbers with a wrong digit stay out; addresses that
    # are spelled out are added once the corpus shows that the gazetteer agrees with the cue.
    r = random.Random(6)
    rows = [f"write a mail to joe{i}@site.com now" for i in range(300)] + [f"contact joe{i} (at) site.com now" for i in range(60)]
    rows += [f"number {r.randrange(10**15, 10**16)} here" for _ in range(200)] + ODD + ["é joe@site.com, 10.0.0.1!"]
    docs = table(spark, [(i, t, None) for i, t in enumerate(rows)])
    found = personal_data.find_personal_data(docs)
    got = found.withColumn("masked", personal_data.mask(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert got[-1].masked == "é <EMAIL>, <IP>!"
    assert got[0].masked == "write a mail to <EMAIL> now"
    for row in got:
        base = [(s.start, s.kind, s.end) for s in row.spans if s.base]
        assert base == plain_spans(row.text or "")
        assert row.text is not None or row.masked is None
    assert not any(s.kind == 2 and not s.base for row in got for s in row.spans)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


# -- trained on labels ---------------------------------------------------------------


def test_toxicity_on_held_out_documents(spark):
    # Made-up stand-ins for insults, inflected, and clean words that look like them.
    r = random.Random(7)
    stems, ends = ["grobnik", "flumpast"], ["", "s", "en", "ish", "ly"]
    rows = []
    for i in range(500):
        said = texts(1, i, 80)[0].split()
        if i % 4 == 0:
            for _ in range(3):
                said.insert(r.randrange(len(said)), r.choice(stems) + r.choice(ends))
        else:
            said.insert(r.randrange(len(said)), r.choice(["grob", "lumpen", "nikto", "past"]))
        rows.append((i, " ".join(said), None))
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    machine = toxicity.train(toxicity.labelled_sentences(docs, labels))
    score = toxicity.toxicity(spark, F.col("text"), machine)
    got = {r.doc_id: r.score for r in docs.select("doc_id", score.alias("score")).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(400, 500))
    disguised = ["g.r.o.b.n.i.k", "g r o b n i k", "grob*nik!", "grobbnik", "GROBNIK"]
    assert all(m > 0 for m in machine.most_toxic([f"you {w} there" for w in disguised]))
    odd = odd_documents(spark).select(score.alias("s")).collect()
    assert all(0 <= row.s < 0.5 for row in odd)
    nothing = toxicity.train(toxicity.labelled_sentences(docs, labels.limit(0)))
    assert nothing.most_toxic(["grobnik", None]) == [-1.0, None]


def test_trees_learn_a_rule_and_bear_single_labels():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 6))
    y = ((x[:, 1] > 0.3) ^ (x[:, 4] > 0)).astype(float)
    model = quality.train(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert np.allclose(quality.train(x, np.ones(3000)).predict(x[:5]), 3001 / 3002)
    assert quality.train(x[:0], y[:0]).predict(x[:1]) == 0.5


def test_quality_on_held_out_documents(spark):
    r = random.Random(9)
    rows = [(i, texts(1, i, 80)[0] if i % 3 else " ".join(r.choice(WORDS) + r.choice(["###", "$$$"]) for _ in range(40)), None)
            for i in range(600)]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    model = quality.train(*quality.labelled_statistics(docs, labels))
    score = quality.quality(spark, F.col("text"), model)
    got = {r.doc_id: r.s for r in docs.select("doc_id", score.alias("s")).collect()}
    assert all((got[i] > 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert all(0 <= row.s <= 1 for row in odd_documents(spark).select(score.alias("s")).collect())


# -- order and mixture ---------------------------------------------------------------


def test_shards_have_equal_sizes_and_the_mixture(spark):
    rows = [(i, "text " * (i % 7), "big" if i % 3 else f"s{i % 4}") for i in range(1003)] + [(5, "again", None)] * 3
    got = sharding.stratified_shards(table(spark, rows), 10).collect()
    assert len(got) == len(rows)
    by = {}
    for row in got:
        by.setdefault(row.shard, []).append(row)
    sizes = [len(v) for v in by.values()]
    assert max(sizes) - min(sizes) <= 1 and sorted(by) == list(range(10))
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    for source, n in Counter(r[2] or "" for r in rows).items():
        for v in by.values():
            assert abs(sum(r.source == source for r in v) - n / 10) < 2
    assert sharding.stratified_shards(odd_documents(spark), 24).count() == odd_documents(spark).count()
    assert sharding.stratified_shards(table(spark, []), 24).count() == 0


def test_mixture_keeps_all_and_meets_the_limit(spark):
    rows = [(i, "word " * (1 + i % 20), "big" if i % 4 else f"s{i // 4 % 5}") for i in range(6000)]
    mixed = mixing.mix_sources(table(spark, rows), max_passes=3.0, block_words=5000).cache()
    used = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert set(used) == set(range(6000)) and max(used.values()) <= 3
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("mix_words").alias("n")).collect()}
    had = Counter()
    for _, t, s in rows:
        had[s] += len(t.split())
    passes = {s: words[s] / had[s] for s in had}
    assert passes["big"] == 1 and 2.7 < max(passes.values()) <= 3.0
    total = sum(words.values())
    for block in mixed.groupBy("mix_block").pivot("source").agg(F.sum("mix_words")).collect():
        whole = sum(block[s] or 0 for s in had)
        assert abs(whole - 5000) < 1500 and abs(block["big"] / whole - words["big"] / total) < 0.12
    odd = odd_documents(spark)
    assert mixing.mix_sources(odd).count() >= odd.count()
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_mixture_meets_an_entropy(spark):
    rows = [(i, "w w", "big" if i % 4 else f"s{i // 4 % 5}") for i in range(4000)]
    mixed = mixing.mix_sources(table(spark, rows), entropy=1.4)
    counts = np.array([r["count"] for r in mixed.groupBy("source").count().collect()], float)
    p = counts / counts.sum()
    assert abs(-(p * np.log(p)).sum() - 1.4) < 0.03
