"""Trailing-window peaks over per-minute series, for one report instant or many.

The reports read a trailing lookback ``as_of - L <= time <= as_of``, take each server's
earliest non-null sample per epoch-aligned minute, sum those per minute, and keep the
third-highest minute sum. A backfill needs the same figure at every tick of a schedule.

Rather than copying raw rows into every tick they fall in, each row is first reduced to
one candidate per (server, minute, segment), where the segment says whether the sample
lies before, exactly at or after the ticks' offset inside the minute. Ticks sit at the
same offset within their minutes, so a tick's window never splits a segment: a segment is
wholly inside or outside it. The reduced candidates (a few per server-minute) are then
expanded to the ticks that include them and combined. The raw scan is read once, with the
outer time bounds pushed to the Parquet reader, and its hot servers are reduced map-side
before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamscope.functions.columns import MINUTE_US, earliest_struct, kth_largest, to_gbps

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_us(t: datetime) -> int:
    """Exact microseconds since the epoch (integer arithmetic, no float rounding)."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return (t - _EPOCH) // timedelta(microseconds=1)


@dataclass(frozen=True)
class Ticks:
    """A regular schedule of report instants: ``first``, ``first + every``, ... ``count`` ticks.

    ``every`` and ``lookback`` must be whole minutes.
    """

    first: datetime
    count: int
    every: timedelta
    lookback: timedelta

    @staticmethod
    def single(as_of: datetime, lookback: timedelta) -> "Ticks":
        return Ticks(as_of, 1, timedelta(minutes=1), lookback)

    @staticmethod
    def between(first: datetime, last: datetime, every: timedelta, lookback: timedelta) -> "Ticks":
        count = int((last - first) / every) + 1
        return Ticks(first, count, every, lookback)

    @property
    def last(self) -> datetime:
        return self.first + self.every * (self.count - 1)

    @property
    def scan_start(self) -> datetime:
        return self.first - self.lookback

    @property
    def offset_us(self) -> int:
        return epoch_us(self.first) % MINUTE_US

    @property
    def first_minute_us(self) -> int:
        us = epoch_us(self.first)
        return us - us % MINUTE_US

    @property
    def every_min(self) -> int:
        return int(self.every.total_seconds() // 60)

    @property
    def lookback_min(self) -> int:
        return int(self.lookback.total_seconds() // 60)

    def minutes_per_window(self) -> int:
        """Minute buckets from floor(tick - lookback) to floor(tick), both included."""
        return self.lookback_min + 1

    def explode(self) -> Column:
        """Generator column with one value per tick, to attach ticks to dimension rows."""
        first_us = epoch_us(self.first)
        step = int(self.every.total_seconds() * 1_000_000)
        ids = F.sequence(F.lit(0).cast("long"), F.lit(self.count - 1).cast("long"))
        return F.explode(F.transform(ids, lambda i: F.timestamp_micros(F.lit(first_us) + i * F.lit(step))))

    def spine(self, spark) -> DataFrame:
        """One row per tick, column ``tick``."""
        first_us = epoch_us(self.first)
        step = int(self.every.total_seconds() * 1_000_000)
        return spark.range(self.count).select(
            F.timestamp_micros(F.lit(first_us) + F.col("id") * F.lit(step)).alias("tick")
        )


def scan_window(df: DataFrame, ticks: Ticks, time_col: str = "time") -> DataFrame:
    """Rows inside the union of all tick windows; the bounds reach the Parquet scan."""
    return df.where((F.col(time_col) >= F.lit(ticks.scan_start)) & (F.col(time_col) <= F.lit(ticks.last)))


def _segment(time_col: Column, offset_us: int) -> tuple[Column, Column]:
    us = F.unix_micros(time_col)
    within = F.pmod(us, F.lit(MINUTE_US))
    minute_us = us - within
    seg = F.when(within < offset_us, F.lit(0)).when(within == offset_us, F.lit(1)).otherwise(F.lit(2))
    return minute_us, seg


def tick_minute_firsts(
    df: DataFrame,
    keys: list[str],
    values: dict[str, Column],
    ticks: Ticks,
    time_col: str = "time",
) -> DataFrame:
    """Per ``keys`` (which should include the server id), tick and minute of that tick's
    window: the earliest non-null value of each expression in ``values`` (equal times:
    the larger). Value expressions return null for rows they do not apply to, so several
    filtered variants share one scan and one aggregation.

    Output columns: keys, ``tick``, ``minute``, one column per value name.
    """
    scoped = scan_window(df, ticks, time_col)
    if ticks.count == 1:
        # One instant: every scanned row is in its window, so one aggregation suffices.
        us = F.unix_micros(F.col(time_col))
        minute = F.timestamp_micros(us - F.pmod(us, F.lit(MINUTE_US))).alias("minute")
        firsts = scoped.groupBy(*[F.col(k) for k in keys], minute).agg(
            *[F.min_by(v, earliest_struct(F.col(time_col), v)).alias(n) for n, v in values.items()])
        return firsts.select(*keys, F.lit(ticks.first).alias("tick"), "minute", *values.keys())
    minute_us, seg = _segment(F.col(time_col), ticks.offset_us)
    projected = scoped.select(
        *[F.col(k) for k in keys],
        minute_us.alias("_m"),
        seg.alias("_seg"),
        *[earliest_struct(F.col(time_col), v).alias(f"_o_{n}") for n, v in values.items()],
        *[v.alias(f"_v_{n}") for n, v in values.items()],
    )
    # One candidate per key, minute and segment: the min of (time, -value) keeps the winner.
    per_segment = projected.groupBy(*keys, "_m", "_seg").agg(
        *[F.min(F.when(F.col(f"_o_{n}").isNotNull(),
                       F.struct(F.col(f"_o_{n}").alias("o"), F.col(f"_v_{n}").alias("v")))).alias(f"_c_{n}")
          for n in values]
    )
    # Ticks (as minute indexes) whose window holds the whole segment; see module docstring.
    look = ticks.lookback_min
    every = ticks.every_min
    first_m = ticks.first_minute_us
    m_idx = (F.col("_m") - F.lit(first_m)) / F.lit(MINUTE_US)
    lo = F.when(F.col("_seg") == 2, m_idx + 1).otherwise(m_idx)
    hi = F.when(F.col("_seg") == 0, m_idx + look - 1).otherwise(m_idx + look)
    k_lo = F.greatest(F.ceil(lo / every), F.lit(0))
    k_hi = F.least(F.floor(hi / every), F.lit(ticks.count - 1))
    first_us = epoch_us(ticks.first)
    step = every * MINUTE_US
    expanded = per_segment.where(k_lo <= k_hi).select(
        *keys,
        "_m",
        F.explode(F.sequence(k_lo.cast("long"), k_hi.cast("long"))).alias("_k"),
        *[f"_c_{n}" for n in values],
    )
    # min ignores null candidates (segments without a value for that field).
    combined = expanded.groupBy(*keys, "_k", "_m").agg(*[F.min(f"_c_{n}").alias(f"_c_{n}") for n in values])
    return combined.select(
        *keys,
        F.timestamp_micros(F.lit(first_us) + F.col("_k") * F.lit(step)).alias("tick"),
        F.timestamp_micros(F.col("_m")).alias("minute"),
        *[F.col(f"_c_{n}.v").alias(n) for n in values],
    )


def minute_sums(firsts: DataFrame, group_keys: list[str], names: list[str]) -> DataFrame:
    """Sum each value over servers per group, tick and minute; null when no server has one."""
    return firsts.groupBy(*group_keys, "tick", "minute").agg(*[F.sum(n).alias(n) for n in names])


def tick_minute_sums(df: DataFrame, group_keys: list[str], keys: list[str], values: dict[str, Column], ticks: Ticks,
                     time_col: str = "time") -> DataFrame:
    """``minute_sums`` of the ``tick_minute_firsts`` of ``group_keys`` and ``keys``, for windows that
    overlap: servers are summed up before a minute is given to the ticks that include it.

    A window starts and ends within a minute. So each server's first value is taken from the
    whole minute, from its part up to the ticks' offset and from the part after it.
    """
    if ticks.count == 1:
        return minute_sums(tick_minute_firsts(df, [*group_keys, *keys], values, ticks, time_col), group_keys, list(values))
    minute_us, seg = _segment(F.col(time_col), ticks.offset_us)
    first = {n: earliest_struct(F.col(time_col), v) for n, v in values.items()}
    firsts = scan_window(df, ticks, time_col).groupBy(*group_keys, *keys, minute_us.alias("_m")).agg(
        *[F.min(F.when(seg <= 1, c)).alias(f"_head_{n}") for n, c in first.items()],
        *[F.min(F.when(seg >= 1, c)).alias(f"_tail_{n}") for n, c in first.items()])
    sums = firsts.groupBy(*group_keys, "_m").agg(*[
        F.sum(-c["nv"]).alias(f"_{part}_{n}") for n in values for part, c in (
            ("head", F.col(f"_head_{n}")), ("tail", F.col(f"_tail_{n}")),
            ("whole", F.least(f"_head_{n}", f"_tail_{n}")))])
    # Minutes and ticks as numbers of minutes since the first tick's minute.
    at = ((F.col("_m") - F.lit(ticks.first_minute_us)) / F.lit(MINUTE_US)).cast("long")
    tick = F.col("_k") * F.lit(ticks.every_min)
    k_lo = F.greatest(F.ceil(at / ticks.every_min), F.lit(0)).cast("long")
    k_hi = F.least(F.floor((at + ticks.lookback_min) / ticks.every_min), F.lit(ticks.count - 1)).cast("long")
    return sums.where(k_lo <= k_hi).select("*", F.explode(F.sequence(k_lo, k_hi)).alias("_k")).select(
        *group_keys,
        F.timestamp_micros(F.lit(epoch_us(ticks.first)) + tick * F.lit(MINUTE_US)).alias("tick"),
        F.timestamp_micros(F.col("_m")).alias("minute"),
        *[F.when(at == tick, F.col(f"_head_{n}")).when(at == tick - ticks.lookback_min, F.col(f"_tail_{n}"))
          .otherwise(F.col(f"_whole_{n}")).alias(n) for n in values])


def window_peaks(
    sums: DataFrame,
    group_keys: list[str],
    names: list[str],
    ticks: Ticks,
    zero_on_gap: dict[str, bool],
    k: int = 3,
) -> DataFrame:
    """Per group and tick, the k-th highest minute sum of each value (repeats counted);
    0 with fewer than k minutes, and 0 when ``zero_on_gap[name]`` and any minute of the
    window has no value. Output columns: group keys, ``tick``, each name, ``<name>_minutes``.
    """
    expected = ticks.minutes_per_window()
    aggs = []
    for n in names:
        aggs.append(kth_largest(F.col(n), k).alias(f"_kth_{n}"))
        aggs.append(F.count(n).alias(f"{n}_minutes"))
    peaks = sums.groupBy(*group_keys, "tick").agg(*aggs)
    out = [F.col(c) for c in group_keys] + [F.col("tick")]
    for n in names:
        v = F.coalesce(F.col(f"_kth_{n}"), F.lit(0))
        if zero_on_gap.get(n, False):
            v = F.when(F.col(f"{n}_minutes") < expected, F.lit(0)).otherwise(v)
        out.append(v.alias(n))
        out.append(F.col(f"{n}_minutes"))
    return peaks.select(*out)


def gbps(col: str) -> Column:
    return to_gbps(F.col(col))


def minute_firsts(df: DataFrame, keys: list[str], values: dict[str, Column], time_col: str = "time",
                  bucket_us: int = MINUTE_US) -> DataFrame:
    """Per keys and epoch-aligned bucket over the whole input: the earliest non-null value
    of each whole-number expression (equal times: the larger). Output: keys, ``minute``, value names."""
    from streamscope.functions.columns import bucket_start, first_value

    return df.groupBy(*[F.col(k) for k in keys], bucket_start(F.col(time_col), bucket_us).alias("minute")).agg(
        *[first_value(v, F.col(time_col), bucket_us).alias(n) for n, v in values.items()]
    )


def bucket_explode(start: datetime, end: datetime, bucket: timedelta = timedelta(minutes=1)) -> Column:
    """Generator column of bucket starts from ``start`` (included) to ``end`` (excluded)."""
    start_us = epoch_us(start)
    step = int(bucket.total_seconds() * 1_000_000)
    n = int((end - start) / bucket)
    ids = F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))
    return F.explode(F.transform(ids, lambda i: F.timestamp_micros(F.lit(start_us) + i * F.lit(step))))


def minute_spine(spark, start: datetime, end: datetime, bucket: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Bucket starts from ``start`` (included) to ``end`` (excluded), column ``minute``."""
    start_us = epoch_us(start)
    step = int(bucket.total_seconds() * 1_000_000)
    n = int((end - start) / bucket)
    return spark.range(n).select(F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step)).alias("minute"))
