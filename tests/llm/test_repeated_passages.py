"""Removal of repeated passages, against a plain table of all windows."""

import random

import pytest

from streamscope.llm import repeated_passages
from tests.llm.test_documents import ODD, WORDS, texts


def plain_removal(rows, window):
    """(doc_id, words, removed words, kept text) by looking up every window."""
    first = {}
    said = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in said:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in said:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return out


def repeating(n, seed):
    """Texts that share passages of 5 to 60 words, whole copies, and copies with other words put in."""
    r = random.Random(seed)
    shared, out = [t.split() for t in texts(12, seed, 60)], []
    for _ in range(n):
        words = [f"u{r.randrange(10**6)}" for _ in range(r.randrange(30))]
        for _ in range(r.randrange(4)):
            passage = list(r.choice(shared))
            if r.random() < 0.4:
                passage[r.randrange(len(passage))] = r.choice(WORDS)
            at = r.randrange(len(words) + 1)
            words[at:at] = passage[r.randrange(4):]
        out.append(r.choice([" ", "\n", " \t"]).join(words))
    return out + r.choices(out, k=n // 5)


@pytest.mark.parametrize("window,common", [(13, 10_000), (13, 3), (5, 10_000), (3, 20)])
def test_removal_equals_a_table_of_windows(spark, window, common):
    given = repeating(250, window + common) + ODD + ["same same " * 20, "same " * 15, "a b " * 40]
    rows = [(i * 7 % 1009 if i % 40 else None, t) for i, t in enumerate(given)]
    rows += [(rows[5][0], rows[6][1]), rows[7], rows[7]]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, anchor int")
    got = repeated_passages.remove_repeated(docs, window, common=common).collect()
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(got) == order(plain_removal(rows, window))


def test_automaton_finds_the_first_owner():
    r = random.Random(5)
    for _ in range(60):
        passages = [[r.choice([b"a", b"b", b"c"]) for _ in range(r.randrange(1, 12))] for _ in range(8)]
        automaton = repeated_passages.SuffixAutomaton()
        for i, words in enumerate(passages):
            automaton.add(words, i)
        for words in [*passages, [r.choice([b"a", b"b", b"x"]) for _ in range(15)]]:
            for window in (1, 3, 5):
                want = [min((i for i, p in enumerate(passages) for j in range(len(p)) if p[j:j + window] == words[at:at + window]),
                            default=2**63 - 1) for at in range(len(words) - window + 1)]
                assert automaton.firsts(words, window) == want


def test_an_empty_table(spark):
    assert repeated_passages.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
