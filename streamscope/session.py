"""Session settings the jobs assume, and the shared folder for checkpoints and versions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# For streams whose state (open minutes per server, last state per source) outgrows
# executor memory: keep it in RocksDB and checkpoint changelogs instead of snapshots.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "streamscope",
                  extra: dict[str, str] | None = None, large_state: bool = False) -> SparkSession:
    """A session with the settings the jobs assume (UTC session time, AQE on); with
    ``large_state`` the streaming state store is RocksDB."""
    b = SparkSession.builder.master(master).appName(app).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    conf = {**RECOMMENDED_CONF, **(LARGE_STATE_CONF if large_state else {}), **(extra or {})}
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep streaming checkpoints, table versions and lineage cuts under it. A cluster
    has to name it, since executors on other machines cannot see a local folder; only a
    single-machine session (a ``local`` master) takes a new folder of its own instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="streamscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/lineage")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def delivered(df: DataFrame, write: Callable[[DataFrame, str], object], out: str | None, purpose: str) -> DataFrame:
    """Compute ``df`` once, hand it to ``write`` with the folder ``out`` (by default a new one
    under the checkpoint root), and return the rows."""
    rows = materialize(df, purpose)
    write(rows, out or fresh_dir(df.sparkSession, f"{purpose}-out"))
    return rows


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and read it back.

    Cuts lineage: what follows reads the files, so a lost executor costs no earlier work,
    and a frame that is used several times is computed once.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
