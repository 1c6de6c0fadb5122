"""Alignment of tokens, against whole texts given to both libraries and a plain overlap of bytes."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamscope.llm import token_alignment
from tests.llm.test_documents import ODD, noise, texts


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(folder + "/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=folder + "/piece_bpe_32k.model")


def spans(tokens):
    out, at = [], 0
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def plain_alignment(text, a, b):
    """Groups as text, and all pairs of A and B ids whose bytes overlap."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}
    raw = (" " + text).encode() if text else b""
    left = a.encode(" " + text, add_special_tokens=False).ids if text else []
    right = b.encode(text) if text else []
    bytes_a = [bytes(letter[c] for c in a.id_to_token(i)) for i in left]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i in right for p in [b.id_to_piece(i)]]
    if b"".join(bytes_a) != raw or b"".join(bytes_b) != raw or not raw:
        return 0, 0, [], []
    at_a, at_b = spans(bytes_a), spans(bytes_b)
    pairs = [(i, j) for (s, e), i in zip(at_a, left) for (t, f), j in zip(at_b, right) if s < f and t < e]
    ends, groups, start = sorted({e for _, e in at_a} & {e for _, e in at_b}), [], 0
    for end in ends:
        groups.append(",".join(str(i) for (s, _), i in zip(at_a, left) if start <= s < end) + "|"
                      + ",".join(str(j) for (s, _), j in zip(at_b, right) if start <= s < end))
        start = end
    return len(left), len(right), groups, pairs


@pytest.mark.parametrize("pairs_at_once", [1 << 20, 50])
def test_alignment_equals_plain_overlaps(spark, libraries, pairs_at_once):
    given = [t[:300] if t else t for t in ODD] + texts(20) + noise(250)
    given += ["▁ under", "a ▁b", " lead", "two  spaces", "end ", "line\n next", "<|endoftext|> x", "</s> <s>", "a\x00b c", "  wide"]
    given += random.Random(3).sample(given[10:], 20)
    rows = [(i if i % 9 else None, t, str(i)) for i, t in enumerate(given)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    got = token_alignment.align_documents(docs, token_alignment.read_tokenizers(), pairs_at_once=pairs_at_once).collect()
    plain = [plain_alignment(t, *libraries) for t in given]
    count = Counter(p for x in plain for p in x[3])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(i if i % 9 else None, n_a, n_b, len(groups), ";".join(groups), len(pairs),
             sum(count[p] == most[p[1]] for p in pairs), sum(count[p] for p in pairs))
            for i, (n_a, n_b, groups, pairs) in enumerate(plain)]
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got) == order(want)
    assert sum(not x[0] for x in plain) >= 4


def test_digests_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "")], "doc_id long, text string")
    files = token_alignment.read_tokenizers()
    whole = {r.doc_id: r.groups for r in token_alignment.align_documents(docs, files).collect()}
    digests = {r.doc_id: r.groups for r in token_alignment.align_documents(docs, files, digest=True).collect()}
    assert digests == {1: hashlib.sha256(whole[1].encode()).hexdigest(), 2: ""}
    assert token_alignment.align_documents(docs.limit(0), files).count() == 0
