"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Exact patterns give the base spans, which are always reported. Looser patterns give further
candidates (numbers without a valid checksum, phone numbers without a country code, spelled-out
addresses). Three labelers vote on every candidate, base spans included: a format rule, a
gazetteer of prefixes and domains, and the words before it; each may abstain. How reliable
they are is not known from labels but estimated by expectation-maximisation over the counts
of all vote patterns in the corpus. The resulting probabilities train a logistic classifier
on the votes and the candidate's surroundings, and it decides which candidates are added.

Votes and surroundings take few values, so the corpus is summed up in a table of at most
``KINDS`` x ``PATTERNS`` rows, whatever its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscope.llm.portions import send_few_documents, texts_of

KINDS = ("email", "ip", "card", "phone")
ABSTAIN, AGAINST, FOR = 0, 1, 2
#: Three votes of three values, and three yes-or-no traits of the surroundings.
PATTERNS = 27 * 8
#: Added spans are at least this likely.
SURE = 0.9

#: An address from its @ on; the part before it is read backwards, so that long runs of
#: letters cost no more than their length.
AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![\w+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")
SPELLED = re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63} ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,10}\b")

#: Top-level domains and leading digits of card issuers and of phone numbers in use.
DOMAINS = frozenset("com org net edu gov io de fr es uk eu info".split())
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "35")
CUES = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|write|address)\b"),
    "ip": re.compile(r"(?i)\b(ip|host|server|address|from)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|payment)\b"),
    "phone": re.compile(r"(?i)\b(phone|call|tel|mobile|fax|contact)\b"),
}
OTHER_NUMBER = re.compile(r"(?i)\b(version|order|invoice|isbn|id|no|ref|serial|token)\b")
BEFORE = 32


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in AT.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def exact_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, kind, end) of the matches that are valid, and of those that are not."""
    good, bad = [(s, 0, e) for s, e in _emails(text)], []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        (good if all(len(p) < 4 and int(p or 0) <= 255 for p in parts) else bad).append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            valid = 14 <= len(digits) <= 19 and luhn(digits)
            if valid or 13 <= len(digits) <= 19:
                (good if valid else bad).append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        (good if 10 <= len(_digits(m[0])) <= 15 else bad).append((m.start(), 3, m.end()))
    return sorted(good), bad


def _votes(text: str, start: int, kind: int, end: int, valid: bool) -> int:
    """The votes and traits of a candidate as one number below ``PATTERNS``."""
    found, digits = text[start:end], _digits(text[start:end])
    before = text[max(0, start - BEFORE):start]
    if kind == 0:
        known = FOR if found.rstrip(")]").split(".")[-1].split(" ")[-1].lower() in DOMAINS else ABSTAIN
    elif kind == 2:
        known = FOR if digits.startswith(ISSUERS) else AGAINST
    elif kind == 3:
        known = AGAINST if digits[:1] == "0" and found[0] == "+" else ABSTAIN
    else:
        known = AGAINST if digits[:1] == "0" else ABSTAIN
    cue = FOR if CUES[KINDS[kind]].search(before) else AGAINST if OTHER_NUMBER.search(before) else ABSTAIN
    traits = ((start > 0 and text[start - 1].isalnum()) + 2 * (end < len(text) and text[end].isalnum())
              + 4 * (kind == 2 and len(digits) in (15, 16)))
    return ((FOR if valid else AGAINST) * 9 + known * 3 + cue) * 8 + traits


def candidates(text: str | None) -> list[tuple[int, int, int, int, bool]]:
    """(start, kind, end, votes, whether it is a base span), by start and kind. Other
    candidates overlap neither base spans nor each other."""
    text = text or ""
    good, bad = exact_spans(text)
    bad += [(m.start(), 3, m.end()) for m in LOCAL_PHONE.finditer(text)]
    if "at)" in text or "at]" in text:
        bad += [(m.start(), 0, m.end()) for m in SPELLED.finditer(text)]
    out = [(*x, _votes(text, *x, True), True) for x in good]
    ends, taken = 0, sorted([(s, e) for s, _, e in good])
    at = 0
    for start, kind, end in sorted(bad):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= ends and not any(s < end and e > start for s, e in taken[at:at + 4]):
            out.append((start, kind, end, _votes(text, start, kind, end, False), False))
            ends = end
    return sorted(out)


def with_candidates(docs: DataFrame, text_col: str, out: str) -> DataFrame:
    """``docs`` with the array column ``out`` of all candidates in a text."""
    kind = "array<struct<start:int,kind:int,end:int,votes:int,base:boolean>>"

    @F.arrow_udf(kind)
    def found(texts: pa.Array) -> pa.Array:
        rows = [candidates(t) for part in texts_of(texts) for t in part]
        flat = [c for r in rows for c in r]
        columns = [pa.array([c[i] for c in flat], pa.int32() if i < 4 else pa.bool_()) for i in range(5)]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32),
                                        pa.StructArray.from_arrays(columns, ["start", "kind", "end", "votes", "base"]))

    send_few_documents(docs.sparkSession)
    return docs.withColumn(out, found(F.col(text_col)))


def _reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability of each vote pattern to be personal data, by expectation-maximisation over
    the labelers' hit rates. It starts from the majority's opinion."""
    likely = np.clip(0.5 + 0.2 * ((votes == FOR).sum(axis=1) - (votes == AGAINST).sum(axis=1)), 0.05, 0.95)
    for _ in range(steps):
        weight = np.stack([(1 - likely) * counts, likely * counts])  # by truth
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        score = np.tile(np.log(prior), (len(votes), 1))
        for v in votes.T:
            said = np.stack([np.bincount(v, w, 3) for w in weight])[:, 1:]  # abstaining says nothing
            rate = (said + [[2, 1], [1, 2]]) / (said.sum(axis=1, keepdims=True) + 3)
            score += np.where(v[:, None] == ABSTAIN, 0, np.log(rate[:, np.maximum(v, 1) - 1]).T)
        likely = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return likely


def _classifier(traits: np.ndarray, likely: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression on soft labels; the fitted probabilities."""
    x = np.hstack([traits, np.ones((len(traits), 1))])
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (share * (p - likely)) + 1e-3 * w
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))


def learn(found: DataFrame, column: str) -> list[int]:
    """The accepted patterns (kind x ``PATTERNS`` + votes), from the candidates of the whole
    corpus."""
    sums = (found.select(F.explode(column).alias("c")).groupBy("c.kind", "c.votes").agg(F.count("*").alias("n"))
            .collect())  # at most KINDS x PATTERNS rows
    accepted = []
    for kind in range(len(KINDS)):
        rows = sorted((r.votes, r.n) for r in sums if r.kind == kind)
        if not rows:
            continue
        codes, counts = np.array(rows).T
        votes = np.stack([codes // 72, codes // 24 % 3, codes // 8 % 3], axis=1)
        likely = _reliabilities(votes, counts)
        traits = np.hstack([votes == FOR, votes == AGAINST, codes[:, None] >> np.arange(3) & 1]).astype(float)
        sure = _classifier(traits, likely, counts) >= SURE
        accepted += [kind * PATTERNS + int(c) for c in codes[sure]]
    return accepted


def keep_accepted(spans: Column, accepted: list[int]) -> Column:
    """Base spans and the candidates whose pattern was accepted."""
    allowed = F.array(*map(F.lit, accepted)).cast("array<int>")
    return F.filter(spans, lambda c: c.base | F.array_contains(allowed, c.kind * PATTERNS + c.votes))


def count_of(spans: Column, kind: int) -> Column:
    """How many of the spans are of one kind (an index of ``KINDS``)."""
    return F.size(F.filter(spans, lambda c: c.kind == F.lit(kind))).cast("long")


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; ends are exclusive."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", F.get(names, c.kind), c.start, c.end)), ",")


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "spans") -> DataFrame:
    """``docs`` with ``out``, the base and added spans of each text: an array of (start, kind
    as an index of ``KINDS``, end, votes, base) by start and kind, in characters. A null or
    empty text has none. ``docs`` is read twice: to learn and to report."""
    found = with_candidates(docs, text_col, out)
    return found.withColumn(out, keep_accepted(F.col(out), learn(found.select(out), out)))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind (``<EMAIL>``); overlapping spans become
    one. Null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            parts, free = [], 0
            for s in spans or ():
                if s["start"] >= free:
                    parts += [text[free:s["start"]], f"<{KINDS[s['kind']].upper()}>"]
                free = max(free, s["end"])
            out.append("".join([*parts, text[free:]]) if parts else text)
        return pa.array(out, pa.string())

    return masked(text, spans)
