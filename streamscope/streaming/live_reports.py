"""Reports that are published as their streams advance and corrected when late rows land.

A report needs only the earliest samples of each series in each minute. Every micro-batch is
reduced to them and added to a table of samples. Reports take the earliest samples of all batches,
so any split into batches, any order of rows and a repeated batch give the same figures, and no
batch rewrites what earlier ones left. The ticks that all streams have passed since, and passed ones
whose windows got samples, are then computed by the same functions as a backfill. An hour gets a new
published version where its figures differ. There is no limit to lateness, since no state waits in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.defaults import GROUP_TICK_FIRST, GROUP_TICK_LAST, WINDOW_END, WINDOW_START, minutes
from streamscope.functions.columns import MINUTE_US, earliest_value, minute_of
from streamscope.operators.timeseries import Ticks, epoch_us, scan_window
from streamscope.operators.versions import latest_partitions, partitions_of, read_partitions, write_partition_versions
from streamscope.plans.fleet import fleet_minute_totals_of, minute_totals, production_shared
from streamscope.plans.groups import GROUP_LOOKBACK, group_peaks
from streamscope.plans.sliding import sliding_peaks
from streamscope.session import fresh_dir, materialize
from streamscope.sources.tables import Tables
from streamscope.streaming.sources import table_stream

HOUR = "hour"
HOUR_US = 60 * MINUTE_US
#: Samples of all measurements: ``series`` tells them apart, ``fleet`` is null where there is none.
SAMPLES = "time timestamp, series string, fleet string, server_id string, bw long, users long"
#: First and last time (microseconds) of each series in one batch.
SPANS = "series string, oldest long, newest long"
SERIES_KEY = ["series", "fleet", "server_id"]


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(HOUR_US))


def earliest_samples(samples: DataFrame, offset_us: int | None) -> DataFrame:
    """For each series, minute and value the earliest sample that is not null (equal times: the
    larger), before, at and after the ticks' offset within the minute: all that any tick can use.
    Without an offset, the earliest of the whole minute."""
    us = F.unix_micros("time")
    within = F.pmod(us, F.lit(MINUTE_US))
    part = [] if offset_us is None else [F.when(within < offset_us, 0).when(within == offset_us, 1).otherwise(2).alias("part")]
    (bw_at, bw), (users_at, users) = [earliest_value(F.col(v), F.col("time")) for v in ("bw", "users")]
    first = samples.groupBy(*SERIES_KEY, (us - within).alias("m"), *part).agg(
        bw_at.alias("bw_at"), bw.alias("bw"), users_at.alias("users_at"), users.alias("users"))
    none = F.lit(None).cast("long")

    def sample(at: str, bw: Column, users: Column) -> Column:
        return F.struct(F.timestamp_micros(F.col("m") + F.col(at)).alias("time"), bw.alias("bw"), users.alias("users"))

    # Mostly one row holds both values.
    each = F.when(F.col("bw_at") == F.col("users_at"), F.array(sample("bw_at", F.col("bw"), F.col("users")))).otherwise(
        F.array(sample("bw_at", F.col("bw"), none), sample("users_at", none, F.col("users"))))
    return first.select(*SERIES_KEY, F.inline(each)).where("time is not null").select(*[
        f.split()[0] for f in SAMPLES.split(", ")])


@dataclass(frozen=True)
class LiveReport:
    """One report: its folder, its ticks, the series that have to pass a tick before it is
    published, and how a backfill computes figures (with a column ``tick``) from samples.

    A report whose windows hold whole minutes only can also give ``figures_of_firsts``: the same
    figures from samples that have each value of a series and minute once, as one batch leaves them."""

    root: str
    ticks: Ticks
    series: tuple[str, ...]
    figures: Callable[[DataFrame, Ticks], DataFrame]
    figures_of_firsts: Callable[[DataFrame, Ticks], DataFrame] | None = None

    def published(self, spark: SparkSession, hours: list[str] | None = None) -> DataFrame:
        """The newest figures of every published tick."""
        schema = self.figures(spark.createDataFrame([], SAMPLES), self.ticks).schema
        return read_partitions(spark, f"{self.root}/figures", HOUR, schema, hours)

    def add(self, batch: DataFrame) -> None:
        """Take in samples, then publish the ticks that have been passed and correct earlier ones."""
        spark, folder = batch.sparkSession, f"{self.root}/samples/batch={uuid.uuid4().hex}"
        offset_us = None if self.figures_of_firsts else self.ticks.offset_us
        earliest_samples(batch, offset_us).withColumn(HOUR, _hour(F.col("time"))).write.partitionBy(HOUR).parquet(folder)
        us = F.unix_micros("time")
        spans = spark.read.schema(SAMPLES).parquet(folder).groupBy("series").agg(F.min(us), F.max(us)).collect()
        if not spans:
            return
        spark.createDataFrame(spans, SPANS).coalesce(1).write.mode("append").parquet(f"{self.root}/spans")
        newest = dict(spark.read.schema(SPANS).parquet(f"{self.root}/spans").groupBy("series").agg(F.max("newest")).collect())
        if newest.keys() >= set(self.series):
            self._publish(spark, min(newest.values()), (min(s[1] for s in spans), max(s[2] for s in spans)))

    def close(self, spark: SparkSession) -> None:
        """Publish all remaining ticks: no more rows will come."""
        self._publish(spark, epoch_us(self.ticks.last) + 1)

    def _computed(self, spark: SparkSession, ticks: Ticks) -> DataFrame:
        """The figures at ``ticks``, from the samples in their windows."""
        hours = range(epoch_us(ticks.scan_start) // HOUR_US, epoch_us(ticks.last) // HOUR_US + 1)
        folders = partitions_of(spark, f"{self.root}/samples", "batch", HOUR, hours)
        if not folders:
            return self.figures(spark.createDataFrame([], SAMPLES), ticks)
        samples = scan_window(spark.read.schema(SAMPLES).parquet(*folders), ticks)
        one_batch = len({f.rsplit("/", 1)[0] for f in folders}) == 1
        return (self.figures_of_firsts if self.figures_of_firsts and one_batch else self.figures)(samples, ticks)

    def _publish(self, spark: SparkSession, passed: int, touched: tuple[int, int] | None = None) -> None:
        """Compute the ticks before ``passed`` that are not published yet, or whose windows reach into
        the span ``touched``, and write the hours whose figures changed. Times are in microseconds."""
        origin, every, lookback = (epoch_us(self.ticks.first), *[
            d // timedelta(microseconds=1) for d in (self.ticks.every, self.ticks.lookback)])
        done = sorted(latest_partitions(spark, f"{self.root}/figures", HOUR), key=int)
        last = self.published(spark, done[-1:]).agg(F.max(F.unix_micros("tick"))).first()[0] if done else None
        start = due = 0 if last is None else (last - origin) // every + 1
        stop = end = min(self.ticks.count, -(-(passed - origin) // every))
        if touched:
            start = max(0, min(due, -(-(touched[0] - origin) // every)))
            if end <= due:
                stop = min(end, (touched[1] + lookback - origin) // every + 1)
        if start >= stop:
            return
        ticks = replace(self.ticks, first=self.ticks.first + start * self.ticks.every, count=stop - start)
        figures = materialize(self._computed(spark, ticks), "figures")
        known = self.published(spark, [h for h in done if epoch_us(ticks.first) // HOUR_US <= int(h) <= epoch_us(ticks.last) // HOUR_US])
        again = F.col("tick").between(F.lit(ticks.first), F.lit(ticks.last))
        before = known.where(again)
        changed = figures.exceptAll(before).unionByName(before.exceptAll(figures)).select(_hour(F.col("tick"))).distinct()
        hours = [r[0] for r in changed.collect()]
        if hours:
            rows = figures.unionByName(known.where(~again)).withColumn(HOUR, _hour(F.col("tick")))
            write_partition_versions(rows.where(F.col(HOUR).isin(hours)), f"{self.root}/figures", HOUR, uuid.uuid4().hex)


def follow(samples: DataFrame, report: LiveReport, checkpoint: str, available_now: bool = True):
    """Keep ``report`` up to date with a stream of samples. Started again on the same
    ``checkpoint``, it goes on after the last finished micro-batch."""
    writer = samples.writeStream.foreachBatch(lambda batch, _: report.add(batch)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# -- resource groups -----------------------------------------------------------------

def group_samples(prt: DataFrame, live: DataFrame) -> DataFrame:
    """Relay and tracker rows (streams or not) as samples."""
    none = F.lit(None)
    return prt.where(F.col("server_brand") == "all").select(
        "time", F.lit("prt").alias("series"), none.cast("string").alias("fleet"), "server_id",
        F.col("send_bw_bps").alias("bw"), F.col("online_count").alias("users"),
    ).unionByName(live.select(
        "time", F.lit("live").alias("series"), none.cast("string").alias("fleet"), "server_id",
        none.cast("long").alias("bw"), F.col("online_count").alias("users")))


def live_group_report(root: str, group_members: DataFrame, first: datetime = GROUP_TICK_FIRST,
                      last: datetime = GROUP_TICK_LAST) -> LiveReport:
    """The resource group report at every half-hour tick."""

    def figures(samples: DataFrame, ticks: Ticks) -> DataFrame:
        prt = samples.where("series = 'prt'").select(
            "time", "server_id", F.lit("all").alias("server_brand"), F.col("bw").alias("send_bw_bps"),
            F.col("users").alias("online_count"))
        live = samples.where("series = 'live'").select("time", "server_id", F.col("users").alias("online_count"))
        return group_peaks(group_members, prt, live, ticks)

    return LiveReport(root, Ticks.between(first, last, minutes(30), GROUP_LOOKBACK), ("prt", "live"), figures)


def group_report_stream_ticks(spark: SparkSession, base: str, files_at_once: int | None = None) -> DataFrame:
    """The resource group report at every half-hour tick, from relay and tracker rows read as
    streams: published once both have passed a tick, and corrected by late rows."""
    root, tables = fresh_dir(spark, "live-groups"), Tables(spark, base)
    report = live_group_report(f"{root}/report", tables.group_members)
    rows = group_samples(table_stream(spark, base, "prt_server_stat", files_at_once),
                         table_stream(spark, base, "live_tracker_stat", files_at_once))
    follow(rows, report, f"{root}/checkpoint")
    report.close(spark)
    return report.published(spark)


# -- on-demand fleets ----------------------------------------------------------------

def fleet_samples(vod: DataFrame) -> DataFrame:
    """On-demand rows that count for their fleet, as samples."""
    return production_shared(vod).select("time", F.lit("vod").alias("series"), "fleet", "server_id",
                                         F.col("out_bw_bps").alias("bw"), F.col("online_user_count").alias("users"))


def live_sliding_peak(root: str, lookback: timedelta = minutes(10), every: timedelta = minutes(2)) -> LiveReport:
    """Third-highest fleet minute totals in the trailing lookback at every export tick."""

    def peaks(totals: DataFrame, samples: DataFrame, ticks: Ticks) -> DataFrame:
        return sliding_peaks(totals, ticks.first, ticks.last, lookback, every, samples.select("fleet").distinct())

    def figures(samples: DataFrame, ticks: Ticks) -> DataFrame:
        rows = samples.select("time", "fleet", "server_id", F.lit("PROD").alias("env_id"), F.lit("all").alias("server_brand"),
                              F.col("bw").alias("out_bw_bps"), F.col("users").alias("online_user_count"))
        return peaks(fleet_minute_totals_of(rows), samples, ticks)

    def figures_of_firsts(samples: DataFrame, ticks: Ticks) -> DataFrame:
        firsts = samples.select("fleet", minute_of(F.col("time")).alias("minute"), F.col("bw").alias("out_bw_bps"),
                                F.col("users").alias("online_user_count"))
        return peaks(minute_totals(firsts), samples, ticks)

    return LiveReport(root, Ticks.between(WINDOW_START + lookback, WINDOW_END, every, lookback), ("vod",), figures,
                      figures_of_firsts)


def every_fleet(peaks: DataFrame, ticks: Ticks) -> DataFrame:
    """``peaks`` with a row for every fleet at every tick: zeros where it was silent."""
    spine = peaks.select("fleet").distinct().select("fleet", ticks.explode().alias("tick"))
    return spine.join(peaks, ["fleet", "tick"], "left").na.fill(0, ["minutes", "bandwidth_gbps_peak", "users_peak"])


def sliding_peak_continuous(spark: SparkSession, base: str, lookback: timedelta = minutes(10),
                            every: timedelta = minutes(2), files_at_once: int | None = None) -> DataFrame:
    """The sliding peaks of the on-demand fleets, emitted as the stream of their rows passes
    each tick, also after silent minutes, and corrected by late rows."""
    root = fresh_dir(spark, "live-peaks")
    report = live_sliding_peak(f"{root}/report", lookback, every)
    follow(fleet_samples(table_stream(spark, base, "vod_server_stat", files_at_once)), report, f"{root}/checkpoint")
    report.close(spark)
    return every_fleet(report.published(spark), report.ticks)
