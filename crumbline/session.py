"""Session helpers: building a session with sensible defaults and locating shared folders."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on. UTC because all calendar parts are defined in UTC.
JOB_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "crumbline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_DEFAULTS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.setdefault("spark.ui.showConsoleProgress", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Calendar parts (year, month, ISO week, hour) are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def setting(spark: SparkSession, key: str) -> str | None:
    """A session setting, else the application's; None when neither is set."""
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def warehouse_root(spark: SparkSession) -> str:
    """The folder that holds the layered tables: the session's warehouse folder, wherever it is.

    On a cluster all executors must share it, as for every table that Spark stores there.
    """
    root = setting(spark, "spark.sql.warehouse.dir") or os.path.join(os.getcwd(), "spark-warehouse")
    return root.removeprefix("file:")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only when neither is set does it fall back to a folder inside the shared
    warehouse, and registers that folder so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = setting(spark, "spark.checkpoint.dir")
    if not root:
        root = os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet and read back.

    Cuts the lineage, so that later jobs neither recompute the rows nor depend on the
    executors that made them.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows; beyond that joins shuffle it.

    For stored tables of a few numbers a row, which are cheap to count.
    """
    return F.broadcast(df) if df.count() <= rows else df


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Stable shared folder for streaming checkpoints, the same in every new session.

    ``spark.sql.streaming.checkpointLocation`` when set, else ``streams`` under the
    configured ``spark.checkpoint.dir`` (not the per-application folder Spark creates in
    it for lineage checkpoints), else a folder inside the shared warehouse.
    """
    location = setting(spark, "spark.sql.streaming.checkpointLocation")
    if location:
        return location
    root = setting(spark, "spark.checkpoint.dir")
    if root:
        return os.path.join(root, "streams")
    return os.path.join(warehouse_root(spark), "_checkpoints", "streams")
