"""Collector settings of renamed hosts: the address, database and login of their monitor's
metric store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscope.plans.edits import renamed_hosts, rewrite_agent_configs, write_agent_configs
from streamscope.session import delivered
from streamscope.sources.tables import Tables


@dataclass(frozen=True)
class LineRule:
    """Lines that begin with ``start`` after optional white space become ``before``, the value of
    ``column`` and ``after``; with ``indented`` they keep their white space."""

    start: str
    column: str
    before: str
    after: str = '"'
    indented: bool = False


STORE_RULES = (
    LineRule("urls = ", "urls", "  urls = ", ""),
    LineRule("database = ", "database", '  database = "'),
    LineRule("username = ", "username", '  username = "'),
    LineRule('password = "', "password", 'password = "', indented=True),
)


def default_store(monitor: Column) -> dict[str, Column]:
    """The metric store of a monitor by the fleet's naming scheme."""
    return {"urls": F.concat(F.lit('["http://tsdb-'), monitor, F.lit('.example.invalid:8086"]')),
            "database": F.lit("edge"), "username": F.lit("writer"), "password": F.concat(F.lit("pw-"), monitor)}


def rewrite_lines(text: Column, rules: tuple[LineRule, ...], values: dict[str, Column]) -> Column:
    """``text`` with the lines that ``rules`` name replaced. Values are inserted as they are; other
    lines, the order of lines and their endings stay."""

    def rewritten(line: Column) -> Column:
        bare, out = F.regexp_replace(line, r"^\s+", ""), line
        indent = F.substr(line, F.lit(1), F.length(line) - F.length(bare))
        ending = F.when(line.endswith("\r"), "\r").otherwise("")
        for rule in rules:
            new = F.concat(indent if rule.indented else F.lit(""), F.lit(rule.before), values[rule.column],
                           F.lit(rule.after), ending)
            out = F.when(bare.startswith(rule.start), new).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, "\n", -1), rewritten), "\n")


def collector_rollout(configs: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Collector texts of ``configs`` with the settings of their monitor's metric store.
    ``store`` (monitor, urls, database, username, password) overrides the default per monitor and
    setting."""
    values = default_store(F.col("monitor"))
    if store is not None:
        configs = configs.join(store, "monitor", "left")
        values = {name: F.coalesce(F.col(name), value) for name, value in values.items()}
    return configs.where("collector_conf is not null").select(
        "hostid", "monitor", "host", rewrite_lines(F.col("collector_conf"), STORE_RULES, values).alias("collector_conf"))


def collector_config_rollout(spark: SparkSession, base: str, store: DataFrame | None = None,
                             out: str | None = None) -> DataFrame:
    """Collector texts that point renamed hosts to their monitor's metric store, written to ``out``
    by monitor for delivery."""
    tables = Tables(spark, base)
    configs = rewrite_agent_configs(renamed_hosts(tables.hosts, tables.change_requests))
    return delivered(collector_rollout(configs, store), write_agent_configs, out, "collectors")
