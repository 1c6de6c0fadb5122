"""One configuration from edits of every form: published, or shown as a preview of its reports.

A deleted group loses its members, and one that is added again starts without any. So a member
belongs to one life of its group, named by the request that began it (``born``); members of
different lives never interact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.defaults import DEFAULT_AS_OF
from streamscope.functions.columns import trimmed_id
from streamscope.operators.changes import FIRST, final_keys, last_before, sequential_outcomes
from streamscope.operators.versions import write_next
from streamscope.plans.edits import brand_changes, form_requests, group_requests, tracker_changes
from streamscope.plans.groups import ROLES, group_names, member_ids, resource_group_report_of, write_report
from streamscope.session import delivered, fresh_dir
from streamscope.sources.tables import Tables

MEMBER = ["group_name", "born", "role", "member_id"]


def group_edits(group_members: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcomes (``seq``, ``form``, ``outcome``) of all group and member requests, applied in one
    order, and the groups and members (``group_name``, ``role``, ``member_id``) they leave."""
    names = group_names(group_members)
    groups = sequential_outcomes(group_requests(changes), ["group_name"], names)
    lives = final_keys(groups, ["group_name"], names).select(
        "group_name", F.coalesce("_last_added_seq", F.lit(FIRST)).alias("born"))

    # The life that a request meets is the latest one begun before it, unless it has ended; then ``born`` is null.
    turns = (groups.where("outcome in ('added', 'deleted')").select("group_name", "seq", "outcome")
             .unionByName(names.select("group_name", F.lit(FIRST).alias("seq"), F.lit("added").alias("outcome"))))
    asked = form_requests(changes, "member").select(
        "seq", F.col("scope").alias("group_name"), F.col("name").alias("role"),
        trimmed_id(F.col("value")).alias("member_id"), "action", F.lit(True).alias("asked"))
    turn = turns.select("group_name", "seq", F.struct("seq", "outcome").alias("turn"))
    met = last_before(asked.unionByName(turn, allowMissingColumns=True), ["group_name"], "turn", "met").where("asked")
    requests = met.select("seq", "group_name", F.when(F.col("met.outcome") == "added", F.col("met.seq")).alias("born"),
                          "role", "member_id", "action")
    valid = (F.col("born").isNotNull() & F.col("member_id").isNotNull() & F.col("role").isin(*ROLES)
             & F.col("action").isin("add", "delete"))
    initial = member_ids(group_members).withColumn("born", F.lit(FIRST))
    members = sequential_outcomes(requests.withColumn("valid", F.coalesce(valid, F.lit(False))), MEMBER, initial)
    left = final_keys(members, MEMBER, initial).join(lives, ["group_name", "born"], "left_semi")
    outcomes = groups.select("seq", F.lit("group").alias("form"), "outcome").unionByName(
        members.select("seq", F.lit("member").alias("form"), "outcome"))
    return outcomes, lives.select("group_name"), left.select("group_name", "role", "member_id")


def published_configuration(brands: DataFrame, trackers: DataFrame, group_members: DataFrame,
                            changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outcome of every request (``seq``, ``form``, ``outcome``), and the configuration after all
    of them: one row per ``kind`` (group, member, brand, tracker), ``parent``, ``name`` and ``value``."""
    changes = changes.dropDuplicates(["seq"])
    outcomes, groups, members = group_edits(group_members, changes)
    brand_outcomes, new_brands = brand_changes(brands, changes)
    tracker_outcomes, new_trackers = tracker_changes(trackers, changes)
    none = F.lit(None).cast("string")
    entries = [(groups, "group", none, "group_name", none), (members, "member", "group_name", "role", "member_id"),
               (new_brands, "brand", "business_unit", "brand", "release_id"),
               (new_trackers, "tracker", none, "tracker", "server_code")]
    rows = None
    for table, kind, *columns in entries:
        part = table.select(F.lit(kind), *columns).toDF("kind", "parent", "name", "value")
        rows = part if rows is None else rows.unionByName(part)
    for form, decided in (("brand", brand_outcomes), ("tracker", tracker_outcomes)):
        outcomes = outcomes.unionByName(decided.select("seq", F.lit(form).alias("form"), "outcome"))
    return outcomes, rows


def config_publish(spark: SparkSession, base: str, out: str | None = None, outcomes: str | None = None) -> DataFrame:
    """The configuration after all submitted edits, in one order whatever their form. It is written
    to ``out`` as its next version, and the outcome of each request to ``outcomes``."""
    t = Tables(spark, base)
    decided, rows = published_configuration(t.brands, t.trackers, t.group_members, t.change_requests)
    write_next(decided, outcomes or fresh_dir(spark, "configuration-outcomes"))
    return delivered(rows, write_next, out, "configuration")


def edit_preview(group_members: DataFrame, changes: DataFrame, prt: DataFrame, live: DataFrame,
                 as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The group report with today's members and with those that the edits leave, side by side.

    Both are one report over groups named by side, so the samples are read and summed up once."""
    _, groups, members = group_edits(group_members, changes.dropDuplicates(["seq"]))
    after = groups.join(members, "group_name", "left").select("group_name", "role", F.col("member_id").alias("server_id"))
    sided = lambda rows, side: rows.withColumn("group_name", F.concat(F.lit(side), "group_name"))
    both = sided(group_members.select(*after.columns), "<").unionByName(sided(after, ">"))
    report = resource_group_report_of(both, prt, live, as_of)
    figures = ["edge_gbps", "edge_users", "tracker_users"]
    old, new = F.col("group_name").startswith("<"), F.col("group_name").startswith(">")
    sides = report.groupBy(F.substr("group_name", F.lit(2)).alias("name")).agg(
        F.when(~F.bool_or(old), "added").when(~F.bool_or(new), "deleted").otherwise("kept").alias("change"),
        *[F.max(F.when(side, F.col(f))).alias(f"{f}_{when}") for f in figures for side, when in ((old, "before"), (new, "after"))])
    return sides.withColumnRenamed("name", "group_name")


def group_edit_preview(spark: SparkSession, base: str, as_of: datetime = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """How the submitted edits would change each resource group's report at ``as_of``; written to
    ``out`` as JSON for whoever approves them."""
    t = Tables(spark, base)
    return delivered(edit_preview(t.group_members, t.change_requests, t.prt_server_stat, t.live_tracker_stat, as_of),
                     write_report, out, "edit-preview")
