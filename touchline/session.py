"""Spark session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``: on a cluster it is shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "touchline", extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution, UTC time and the web UI off. Without ``master``
    and ``shuffle_partitions`` the environment's or Spark's own values hold."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Pages reach 200 KB; 1,000 rows per Arrow batch keeps a Python worker's batch
        # near 200 MB at worst instead of the default 10,000 rows.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
        # Streaming state (pages seen, latest rows per key) lives in RocksDB on local
        # disk with changelog checkpoints, not on the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Raises when neither is set: a job must not guess a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        # In local mode this machine is the whole cluster, so its disk is shared storage.
        folder = tempfile.mkdtemp(prefix="touchline-ckpt-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh sub-folder of the shared work folder, unique to this call."""
    return "/".join([checkpoint_root(spark), "touchline", *parts, uuid.uuid4().hex[:12]])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later actions and lost
    executors do not recompute its whole plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
