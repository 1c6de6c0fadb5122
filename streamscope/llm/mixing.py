"""Training mixtures: flatten the shares of sources without repeating any too often.

A source with the share p of all tokens gets a weight in proportion to p to an exponent: 1
keeps the corpus as it is, 0 weighs all sources alike. The exponent is the lowest one for
which no source is repeated more often than allowed or, where a target entropy is given, the
one that meets it. The token budget is the smallest for which every document is used at least
once, so small sources are passed several times, the last time in part.

The sequence is cut into blocks of equal budget. Every pass over a source is a new
permutation of its documents, laid out evenly over its stretch of blocks, so each block holds
the mixture. A document's place in a permutation is a hash, uniform from 0 to 1: budgets are
met up to the chance of a random order, and no source is ever sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscope.session import materialize

#: The exponent's interval is cut into so many parts, so many times.
PARTS, ROUNDS = 16, 6


def word_count(text: Column) -> Column:
    """Words of a text, the token measure of a mixture; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def _exponent(shares: DataFrame, max_passes: float, entropy: float | None) -> float:
    """Search by bisection in ``PARTS`` parts at a time; all trials of a round are one
    aggregation over ``shares(p)``, and nothing but its result leaves the executors."""
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tries = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        sums = []
        for a in tries:
            weight = F.pow("p", F.lit(a))
            sums += [F.max(F.pow("p", F.lit(a - 1))) / F.min(F.pow("p", F.lit(a - 1))),
                     F.log(F.sum(weight)) - F.sum(weight * a * F.log("p")) / F.sum(weight)]
        got = shares.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        if got[0] is None:
            return 1.0
        # The highest trial always holds: nothing is repeated, and entropy is at its lowest.
        fits = [got[2 * i] <= max_passes if entropy is None else got[2 * i + 1] <= entropy for i in range(PARTS)]
        first = fits.index(True) if True in fits else PARTS
        if first == 0:
            return tries[0]
        low, high = tries[first - 1], tries[first]
    return high


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                max_passes: float = 2.0, entropy: float | None = None, block_words: int = 1_000_000,
                seed: int = 1, prefix: str = "mix_") -> DataFrame:
    """Every document as often as the mixture uses it, with its columns and ``words``, ``pass``
    (from 0), ``block`` and ``order`` (its place within the block, from 0 to 1), named with
    ``prefix``.

    Every document is used at least once, and no source more than ``max_passes`` times
    (rounded up for single documents). ``entropy``, in nats, replaces that limit by a target
    for the weights; the corpus's own mixture is kept where it is above the target already.
    A null source is a source of its own. Sources without any word are passed once. Repeated
    rows are placed alike; null ids and texts and empty tables are fine.
    """
    own = {c: prefix + c for c in ("source", "words", "key", "passes", "pass", "block", "order", "place")}
    col = {k: F.col(v) for k, v in own.items()}
    rows = docs.withColumns({own["source"]: F.xxhash64(source_col), own["words"]: word_count(F.col(text_col)),
                             own["key"]: F.xxhash64(F.lit(seed), id_col, text_col)})

    def place(turn: Column) -> Column:
        """A new uniform place from 0 to 1 for each pass."""
        mixed = F.shiftrightunsigned(F.xxhash64(col["key"], turn), 11)
        return mixed * F.lit(2.0**-53)

    sources = materialize(rows.groupBy(own["source"]).agg(F.sum(own["words"]).alias("n")).where("n > 0"), "mixture")
    total = sources.agg(F.sum("n")).first()[0] or 0
    shares = materialize(sources.withColumn("p", F.col("n") / F.lit(float(total or 1))), "mixture")
    exponent = _exponent(shares, max_passes, entropy)
    least = shares.agg(F.min(F.pow("p", F.lit(exponent - 1)))).first()[0] or 1.0
    planned = shares.select(own["source"], (F.pow("p", F.lit(exponent - 1)) / least).alias(own["passes"]))
    budget = (shares.agg(F.sum(F.pow("p", F.lit(exponent)) / least)).first()[0] or 0.0) * total
    blocks = max(1, round(budget / block_words))
    turns = F.sequence(F.lit(0), F.greatest(F.ceil(F.coalesce(col["passes"], F.lit(1.0)) - 1e-9), F.lit(1)).cast("int") - 1)
    # One row per source: small next to the documents, and split off a hot source by Spark's
    # own skew handling where it is not small enough to be sent to all executors.
    used = (rows.join(planned, own["source"], "left").withColumn(own["passes"], F.coalesce(own["passes"], F.lit(1.0)))
            .withColumn(own["pass"], F.explode(turns)).withColumn(own["place"], place(col["pass"]))
            .where(col["pass"] + col["place"] < F.greatest(col["passes"], F.lit(1.0))))
    at = (col["pass"] + col["place"]) / col["passes"] * blocks
    return (used.withColumn(own["block"], F.least(F.floor(at), F.lit(blocks - 1)).cast("int"))
            .withColumn(own["order"], F.shiftrightunsigned(F.xxhash64(own["key"], own["pass"], F.lit(-1)), 11) * F.lit(2.0**-53))
            .drop(*(own[c] for c in ("source", "key", "passes", "place"))))
