"""Bulk edits of the dimension tables and the host inventory from submitted change forms.

Every job returns one outcome per request and can write the changed table as a new
version (never over the table being read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscope.functions.columns import is_blank, strip_ws, trimmed_id
from streamscope.operators.changes import final_keys, sequential_outcomes
from streamscope.operators.versions import write_next
from streamscope.plans.groups import member_ids
from streamscope.session import delivered, fresh_dir
from streamscope.sources.tables import Tables

ROLES = ("prt", "trackers")
UNITS = ("opt", "spc")


def form_requests(changes: DataFrame, form: str) -> DataFrame:
    """Requests of one form, identical rows (forms submitted twice) counted once."""
    return changes.where(F.col("form") == form).distinct()


def _saved(spark: SparkSession, changed: tuple[DataFrame, DataFrame], out: str | None, table: str) -> DataFrame:
    """Write the changed table as the next version under ``out`` (by default a new folder) and
    return the outcomes."""
    outcomes, rows = changed
    write_next(rows, out or fresh_dir(spark, table))
    return outcomes


def _known_action() -> Column:
    return F.col("action").isin("add", "delete")


# -- group members -------------------------------------------------------------------

def member_changes(group_members: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, new membership rows) for member add/delete requests."""
    keys = ["group_name", "role", "member_id"]
    initial = member_ids(group_members)
    groups = group_members.select(F.col("group_name").alias("_g")).distinct()
    reqs = form_requests(changes, "member").select(
        "seq", F.col("scope").alias("group_name"), F.col("name").alias("role"),
        trimmed_id(F.col("value")).alias("member_id"), "action")
    reqs = reqs.join(groups, reqs["group_name"] == groups["_g"], "left")
    valid = F.col("member_id").isNotNull() & F.col("_g").isNotNull() & F.col("role").isin(*ROLES) & _known_action()
    outcomes = sequential_outcomes(reqs.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_g"), keys, initial)
    remaining = final_keys(outcomes, keys, initial).select("group_name", "role", F.col("member_id").alias("server_id"))
    empty = group_members.select("group_name").distinct().join(remaining.select("group_name").distinct(), "group_name",
                                                                 "left_anti")
    table = remaining.unionByName(empty.select("group_name", F.lit(None).cast("string").alias("role"),
                                               F.lit(None).cast("string").alias("server_id")))
    return outcomes.select("seq", "group_name", "role", "member_id", "action", "outcome"), table


def member_change_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outcome per member add or delete request, applied in submission order.
    The changed table is written to ``out`` as its next version."""
    t = Tables(spark, base)
    return _saved(spark, member_changes(t.group_members, t.change_requests), out, "group_members")


# -- groups --------------------------------------------------------------------------

def group_requests(changes: DataFrame) -> DataFrame:
    """Requests to add or delete groups, and whether they are ``valid``."""
    reqs = form_requests(changes, "group").select("seq", F.col("scope").alias("group_name"), "action")
    return reqs.withColumn("valid", ~is_blank(F.col("group_name")) & _known_action())


def group_changes(group_members: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    keys = ["group_name"]
    initial = group_members.select("group_name").distinct()
    outcomes = sequential_outcomes(group_requests(changes), keys, initial)
    final = final_keys(outcomes, keys, initial)
    kept = group_members.join(final.where(~F.col("_recreated")).select("group_name"), "group_name", "left_semi")
    fresh = final.where(F.col("_recreated")).select(
        "group_name", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("server_id"))
    return outcomes.select("seq", "group_name", "action", "outcome"), kept.unionByName(fresh)


def group_change_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outcome per group creation or deletion; a deleted group loses its members.
    The changed table is written to ``out`` as its next version."""
    t = Tables(spark, base)
    return _saved(spark, group_changes(t.group_members, t.change_requests), out, "group_members")


# -- brands and trackers -------------------------------------------------------------

def _payload_changes(initial_rows: DataFrame, reqs: DataFrame, keys: list[str], payload: str):
    outcomes = sequential_outcomes(reqs, keys, initial_rows.select(*keys))
    final = final_keys(outcomes, keys, initial_rows.select(*keys))
    added = outcomes.where(F.col("outcome") == "added").select(*keys, F.col("seq").alias("_last_added_seq"),
                                                               F.col(payload).alias("_new"))
    init_payload = initial_rows.select(*keys, F.col(payload).alias("_old"))
    table = final.join(added, keys + ["_last_added_seq"], "left").join(init_payload, keys, "left").select(
        *keys, F.coalesce(F.col("_new"), F.col("_old")).alias(payload))
    return outcomes, table


def brand_changes(brands: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    keys = ["business_unit", "brand"]
    initial = brands.dropDuplicates(keys)
    reqs = form_requests(changes, "brand").select(
        "seq", F.col("scope").alias("business_unit"), F.col("name").alias("brand"),
        F.col("value").alias("release_id"), "action")
    valid = (~is_blank(F.col("business_unit")) & ~is_blank(F.col("brand")) & ~is_blank(F.col("release_id"))
             & F.col("business_unit").isin(*UNITS) & _known_action())
    outcomes, table = _payload_changes(initial, reqs.withColumn("valid", F.coalesce(valid, F.lit(False))), keys,
                                       "release_id")
    return outcomes.select("seq", "business_unit", "brand", "release_id", "action", "outcome"), table.select(
        "business_unit", "brand", "release_id")


def brand_change_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outcome per brand insert or delete; existing brands keep their release id.
    The changed table is written to ``out`` as its next version."""
    t = Tables(spark, base)
    return _saved(spark, brand_changes(t.brands, t.change_requests), out, "brands")


def tracker_changes(trackers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    keys = ["tracker"]
    reqs = form_requests(changes, "tracker").select(
        "seq", F.col("name").alias("tracker"), F.col("value").alias("server_code"), "action")
    valid = ~is_blank(F.col("tracker")) & ~is_blank(F.col("server_code")) & _known_action()
    outcomes, table = _payload_changes(trackers, reqs.withColumn("valid", valid), keys, "server_code")
    return outcomes.select("seq", "tracker", "server_code", "action", "outcome"), table


def tracker_change_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outcome per tracker insert or delete; existing trackers keep their server code.
    The changed table is written to ``out`` as its next version."""
    t = Tables(spark, base)
    return _saved(spark, tracker_changes(t.trackers, t.change_requests), out, "trackers")


# -- hosts ---------------------------------------------------------------------------

INVALID_LINE = "Invalid format in line '{}'. Expected 'IP,hostname'."


def validated_host_requests(changes: DataFrame) -> DataFrame:
    reqs = form_requests(changes, "hostname").select("seq", F.col("scope").alias("monitor"),
                                                     F.coalesce(F.col("value"), F.lit("")).alias("line"))
    parts = F.split(F.col("line"), ",", -1)
    ok = F.size(parts) == 2
    prefix, suffix = INVALID_LINE.split("{}")
    return reqs.select(
        "seq", "monitor",
        F.when(ok, strip_ws(parts.getItem(0))).alias("ip"),
        F.when(ok, strip_ws(parts.getItem(1))).alias("hostname"),
        F.when(ok, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        F.when(~ok, F.concat(F.lit(prefix), F.col("line"), F.lit(suffix))).alias("error"),
    )


def host_request_validate(spark: SparkSession, base: str) -> DataFrame:
    """Parse bulk 'ip,hostname' lines: valid ones with trimmed parts, others with an error."""
    return validated_host_requests(Tables(spark, base).change_requests)


def host_lookups(hosts: DataFrame, changes: DataFrame) -> DataFrame:
    valid = validated_host_requests(changes).where(F.col("status") == "valid")
    first = hosts.groupBy("monitor", "ip").agg(F.min("hostid").alias("hostid"))
    out = valid.join(first, ["monitor", "ip"], "left")
    return out.select("seq", "monitor", "ip", "hostid", F.col("hostid").isNotNull().alias("found"), "hostname")


def host_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The inventory host (smallest hostid by monitor and exact IP) of each valid rename."""
    t = Tables(spark, base)
    return host_lookups(t.hosts, t.change_requests).drop("hostname")


def renamed_hosts(hosts: DataFrame, changes: DataFrame) -> DataFrame:
    """The inventory after renames: host and name become the latest matching hostname."""
    found = host_lookups(hosts, changes).where("found").groupBy("monitor", "hostid").agg(
        F.max_by("hostname", "seq").alias("_new"))
    out = hosts.join(found, ["monitor", "hostid"], "left")
    return out.select(
        "hostid", "monitor", "ip",
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("host")).alias("host"),
        F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("name")).alias("name"),
        "agent_conf", "collector_conf",
        F.col("_new").isNotNull().alias("_renamed"), F.col("host").alias("_old_host"),
    )


def host_rename_apply(spark: SparkSession, base: str, out: str | None = None, misses: str | None = None) -> DataFrame:
    """Inventory after applying valid rename requests, written to ``out`` as its next version.
    Requests that found no host are written to ``misses``."""
    t = Tables(spark, base)
    rename_misses(t.hosts, t.change_requests).write.json(misses or fresh_dir(spark, "rename-misses"))
    return delivered(renamed_hosts(t.hosts, t.change_requests).drop("_renamed", "_old_host"), write_next, out, "hosts")


def rename_misses(hosts: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid rename requests whose host is not in the inventory."""
    return host_lookups(hosts, changes).where(~F.col("found")).select("seq", "monitor", "ip", "hostname")


def rename_outcomes(hosts: DataFrame, changes: DataFrame) -> DataFrame:
    """What became of every rename line: renamed (and which name it replaced, and whether it
    is still in force), missing or invalid."""
    who = changes.where("form = 'hostname'").select("seq", "submitted_by").distinct()
    first = hosts.groupBy("monitor", "ip").agg(F.min(F.struct("hostid", "host")).alias("found"))
    looked_up = (validated_host_requests(changes).join(who, "seq").join(first, ["monitor", "ip"], "left")
                 .select("seq", "submitted_by", "monitor", "ip", "hostname", "status", "found.*"))
    by_host = Window.partitionBy("monitor", "hostid").orderBy("seq")
    renamed = looked_up.where("hostid is not null").select(
        "seq", "submitted_by", "monitor", "ip", "hostname", F.lit("renamed").alias("outcome"), "hostid",
        F.lag("hostname", 1).over(by_host).alias("before"), "host", F.lead("seq").over(by_host).isNull().alias("in_force"))
    others = looked_up.where("hostid is null").select(
        "seq", "submitted_by", "monitor", "ip", "hostname",
        F.when(F.col("status") == "invalid", "invalid").otherwise("missing").alias("outcome"), "hostid",
        F.lit(None).cast("string").alias("previous_host"), F.lit(False).alias("in_force"))
    return renamed.withColumn("previous_host", F.coalesce("before", "host")).select(*others.columns).unionByName(others)


def host_rename_audit(spark: SparkSession, base: str, failures: str | None = None) -> DataFrame:
    """Outcome of every submitted rename line, for operators. Missing hosts and invalid lines
    are also written to ``failures`` as a report of their own."""
    t = Tables(spark, base)
    return delivered(rename_outcomes(t.hosts, t.change_requests),
                     lambda rows, path: rows.where("outcome != 'renamed'").write.json(path), failures, "rename-failures")


def host_deletions(hosts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, reduced inventory). The k-th request for a monitor and IP deletes the
    k-th smallest hostid holding that IP, since each request removes the smallest left."""
    reqs = form_requests(changes, "host_delete").select(
        "seq", F.col("scope").alias("monitor"), strip_ws(F.col("value")).alias("ip")).where(
        F.col("ip").isNotNull() & (F.col("ip") != ""))
    rk = reqs.withColumn("_k", F.row_number().over(Window.partitionBy("monitor", "ip").orderBy("seq")))
    hk = hosts.select("monitor", "ip", "hostid").withColumn(
        "_k", F.row_number().over(Window.partitionBy("monitor", "ip").orderBy("hostid")))
    matched = rk.join(hk, ["monitor", "ip", "_k"], "left")
    outcomes = matched.select("seq", "monitor", "ip", "hostid",
                              F.when(F.col("hostid").isNotNull(), F.lit("deleted")).otherwise(F.lit("missing")).alias("outcome"))
    gone = outcomes.where(F.col("hostid").isNotNull()).select("monitor", "hostid")
    return outcomes, hosts.join(gone, ["monitor", "hostid"], "left_anti")


def host_delete_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outcome per host deletion by IP, applied in order.
    The changed table is written to ``out`` as its next version."""
    t = Tables(spark, base)
    return _saved(spark, host_deletions(t.hosts, t.change_requests), out, "hosts")


def _literal_replacement(col: Column) -> Column:
    # regexp_replace treats '$' and '\' in the replacement specially; escape both.
    return F.regexp_replace(col, r"([\\$])", r"\\$1")


def rewrite_agent_configs(renamed: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Agent and collector configuration texts of renamed hosts with the new hostname and
    the monitor's server address. ``profile(monitor, server)`` overrides the default
    server ``<monitor>.example.invalid``."""
    changed = renamed.where(F.col("_renamed") & (F.col("host") != F.col("_old_host")))
    if profile is not None:
        changed = changed.join(profile, "monitor", "left")
        server = F.coalesce(F.col("server"), F.concat(F.col("monitor"), F.lit(".example.invalid")))
    else:
        server = F.concat(F.col("monitor"), F.lit(".example.invalid"))
    n = _literal_replacement(F.col("host"))
    s = _literal_replacement(server)
    agent = F.col("agent_conf")
    agent = F.regexp_replace(agent, F.lit(r"(?m)^Hostname=[^\r\n]*"), F.concat(F.lit("Hostname="), n))
    agent = F.regexp_replace(agent, F.lit(r"(?m)^Server=[^\r\n]*"), F.concat(F.lit("Server="), s))
    agent = F.regexp_replace(agent, F.lit(r"(?m)^ServerActive=[^\r\n]*"), F.concat(F.lit("ServerActive="), s))
    coll = F.regexp_replace(F.col("collector_conf"), F.lit(r"(?m)^ *hostname = [^\r\n]*"),
                            F.concat(F.lit('  hostname = "'), n, F.lit('"')))
    return changed.select("hostid", "monitor", "host", agent.alias("agent_conf"), coll.alias("collector_conf"))


def agent_config_rewrite(spark: SparkSession, base: str, profile: DataFrame | None = None,
                         out: str | None = None) -> DataFrame:
    """Rewritten agent and collector configs of the hosts a rename changes, written to ``out``
    by monitor. ``profile`` is that of ``rewrite_agent_configs``."""
    t = Tables(spark, base)
    return delivered(rewrite_agent_configs(renamed_hosts(t.hosts, t.change_requests), profile), write_agent_configs, out,
                     "configs")


def config_drift(hosts: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Settings of agent and collector texts that differ from the inventory or are not set.
    Of several lines for a setting the last counts; ``profile`` is that of
    ``rewrite_agent_configs``."""
    texts = hosts.select("monitor", "hostid", "host", "agent_conf", "collector_conf").distinct()
    server = F.concat("monitor", F.lit(".example.invalid"))
    if profile is not None:
        texts, server = texts.join(profile, "monitor", "left"), F.coalesce("server", server)

    def last_value(lines: Column, prefix: str) -> Column:
        line = F.get(F.reverse(F.filter(lines, lambda x: x.startswith(prefix))), F.lit(0))
        return F.substr(line, F.lit(len(prefix) + 1))

    agent = F.split("agent_conf", "\r?\n", -1)
    collector = F.transform(F.split("collector_conf", "\r?\n", -1), lambda x: F.regexp_replace(x, r"^\s+", ""))
    unquoted = F.regexp_replace(last_value(collector, "hostname = "), r'(?s)\A"(.*)"\z', "$1")
    checks = [("agent", "Hostname", F.col("host"), last_value(agent, "Hostname=")),
              ("agent", "Server", server, last_value(agent, "Server=")),
              ("agent", "ServerActive", server, last_value(agent, "ServerActive=")),
              ("collector", "hostname", F.col("host"), unquoted)]
    settings = F.array(*[F.struct(F.lit(file).alias("file"), F.lit(name).alias("setting"), expected.alias("expected"),
                                  found.alias("found"), F.col(f"{file}_conf").isNotNull().alias("given"))
                         for file, name, expected, found in checks])
    return (texts.select("monitor", "hostid", F.inline(settings))
            .where(F.col("given") & ~F.col("found").eqNullSafe(F.col("expected"))).drop("given"))


def host_config_drift(spark: SparkSession, base: str, profile: DataFrame | None = None) -> DataFrame:
    """Hosts whose agent or collector configuration disagrees with the inventory."""
    return config_drift(Tables(spark, base).hosts, profile)


def write_agent_configs(configs: DataFrame, path: str) -> None:
    """Write rewritten configuration texts per monitor, for delivery to the hosts."""
    configs.write.mode("errorifexists").partitionBy("monitor").json(path)


# -- summaries -----------------------------------------------------------------------

def change_outcomes(t: Tables) -> DataFrame:
    """(seq, form, outcome) for every request of every form."""
    parts = [
        member_changes(t.group_members, t.change_requests)[0].select("seq", F.lit("member").alias("form"), "outcome"),
        group_changes(t.group_members, t.change_requests)[0].select("seq", F.lit("group").alias("form"), "outcome"),
        brand_changes(t.brands, t.change_requests)[0].select("seq", F.lit("brand").alias("form"), "outcome"),
        tracker_changes(t.trackers, t.change_requests)[0].select("seq", F.lit("tracker").alias("form"), "outcome"),
        host_deletions(t.hosts, t.change_requests)[0].select("seq", F.lit("host_delete").alias("form"), "outcome"),
    ]
    val = validated_host_requests(t.change_requests).select("seq", "status")
    look = host_lookups(t.hosts, t.change_requests).select("seq", "found")
    hostname = val.join(look, "seq", "left").select(
        "seq", F.lit("hostname").alias("form"),
        F.when(F.col("status") == "invalid", F.lit("invalid"))
        .when(F.col("found"), F.lit("renamed")).otherwise(F.lit("missing")).alias("outcome"))
    out = hostname
    for p in parts:
        out = out.unionByName(p)
    return out


def change_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per operator, form and outcome: how many requests."""
    t = Tables(spark, base)
    who = t.change_requests.select("seq", "form", "submitted_by").distinct()
    return change_outcomes(t).join(who, ["seq", "form"]).groupBy("submitted_by", "form", "outcome").agg(
        F.count(F.lit(1)).alias("requests"))


def dimension_select(spark: SparkSession, base: str, group_name: str = "cobalt-east",
                     business_unit: str = "spc") -> DataFrame:
    """The members of one group by role and the brands of one business unit."""
    t = Tables(spark, base)
    members = t.group_members.where((F.col("group_name") == group_name) & F.col("server_id").isNotNull()).select(
        F.col("role").alias("kind"), F.col("server_id").alias("item"))
    brands = t.brands.where((F.col("business_unit") == business_unit) & F.col("brand").isNotNull()).select(
        F.lit("brands").alias("kind"), F.col("brand").alias("item"))
    lists = members.unionByName(brands).groupBy("kind").agg(F.sort_array(F.collect_list("item")).alias("items"))
    kinds = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in ("prt", "trackers", "brands")])).alias("kind"))
    return kinds.join(lists, "kind", "left").select(
        "kind", F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items"))


def write_table_version(df: DataFrame, root: str) -> str:
    """Write a changed dimension or inventory table as the next version under ``root``."""
    return write_next(df, root)
