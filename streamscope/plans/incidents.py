"""Status feeds and source catalogues together: when sources died and why, and what a server's
maintenance would take down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.plans.listings import listing_items_of, source_states
from streamscope.plans.status import flatten_elements, status_flatten_of
from streamscope.session import materialize
from streamscope.sources.status import snapshot_elements
from streamscope.sources.tables import Tables

SERVER_ROLES = ("master", "forward")


def distinct_polls(listings: DataFrame) -> DataFrame:
    """Of listings with one fetch time and body only that with the smallest id. Bodies are told
    apart by digest, so they are not moved."""
    first = listings.groupBy("fetched_at", F.sha2("body", 256)).agg(F.min("listing_id").alias("listing_id"))
    return listings.join(first.select("listing_id"), "listing_id", "left_semi")


def dead_spells(states: DataFrame) -> DataFrame:
    """Runs of listings in which a source of ``states`` (see ``source_states``) is dead. Listings
    without the source neither break nor extend a run."""
    order = ["fetched_at", "listing_id"]
    listed = Window.partitionBy("source_name").orderBy(*order)
    begins = F.col("dead") & ~F.coalesce(F.lag("dead").over(listed), F.lit(False))
    runs = (states.select("*", begins.cast("int").alias("begins"), F.lead("fetched_at").over(listed).alias("next"))
            .withColumn("run", F.sum("begins").over(listed)))
    return runs.where("dead").groupBy("source_name", "run").agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("last_dead_at"),
        F.max_by("next", F.struct(*order)).alias("recovered_at"), F.count("*").alias("listings"),
        F.min_by("stream_id", F.struct(*order)).alias("stream_id")).drop("run")


def with_stream_state(spells: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``stream_state``: what the latest of ``polls(stream_id, polled_at, up)`` until
    ``started_at`` says about the stream. Polls of a stream at one time count as one, so a window
    holds as many rows as there were poll times and spells."""
    states = polls.groupBy("stream_id", F.col("polled_at").alias("at")).agg(
        F.when(F.bool_or("up"), "up").otherwise("down").alias("state"))
    rows = spells.withColumn("at", F.col("started_at")).unionByName(states, allowMissingColumns=True)
    # The range ends with the row's own time, so a poll at the very start of a spell counts.
    # Spells without a stream find none, and need not come together.
    apart = F.when(F.col("stream_id").isNull(), F.col("source_name"))
    until = Window.partitionBy("stream_id", apart).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("stream_state", F.coalesce(F.last("state", True).over(until), F.lit("unknown")))
    return found.where("source_name is not null").select(*spells.columns, "stream_state")


def dead_source_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Every spell in which a source was dead, with the state that its stream had when it began."""
    t = Tables(spark, base)
    polls = flatten_elements(snapshot_elements(t.status_snapshots), keep=("polled_at",)).select(
        "stream_id", "polled_at", F.col("master_status").alias("up"))
    spells = dead_spells(source_states(distinct_polls(t.catalogue_polls)))
    return with_stream_state(spells, polls).select(
        "source_name", "started_at", "last_dead_at", "recovered_at", "listings", "stream_id", "stream_state")


def impact(points: DataFrame, items: DataFrame) -> DataFrame:
    """Per role and server of ``points``: how many streams it carries, which of them no other server
    has in that role, and which sources of ``items`` take all their streams from those."""
    servers = [F.struct(F.lit(role).alias("role"), F.col(f"{role}_server_id").alias("server_id")) for role in SERVER_ROLES]
    placed = materialize(points.where("stream_id != 'null'").select("stream_id", F.inline(F.array(*servers)))
                         .where("server_id != 'null'").distinct(), "placed")
    only = (placed.groupBy("role", "stream_id").agg(F.count("*").alias("n"), F.min("server_id").alias("server_id"))
            .where("n = 1").drop("n"))
    links = (items.where("source_name is not null and stream_id is not null").select("source_name", "stream_id").distinct()
             .withColumn("role", F.explode(F.array(*map(F.lit, SERVER_ROLES)))))
    # A source is lost with a server if each of its streams is there only.
    sources = (links.join(only, ["role", "stream_id"], "left").groupBy("role", "source_name")
               .agg(F.count("*").alias("n"), F.count("server_id").alias("lost"), F.min("server_id").alias("server_id"),
                    F.max("server_id").alias("last"))
               .where("n = lost and server_id = last"))
    server = ["role", "server_id"]
    listed = lambda rows, item, name: rows.groupBy(*server).agg(F.array_sort(F.collect_list(item)).alias(name))
    none = F.array().cast("array<string>")
    return (placed.groupBy(*server).agg(F.count("*").alias("streams"))
            .join(listed(only, "stream_id", "lost_streams"), server, "left")
            .join(listed(sources, "source_name", "lost_sources"), server, "left")
            .select(*server, "streams", F.coalesce("lost_streams", none).alias("lost_streams"),
                    F.coalesce("lost_sources", none).alias("lost_sources")))


def maintenance_impact(spark: SparkSession, base: str) -> DataFrame:
    """For each master and forward server, the streams and sources that its maintenance would take down."""
    t = Tables(spark, base)
    return impact(status_flatten_of(t.status_snapshots), listing_items_of(t.catalogue_polls))
