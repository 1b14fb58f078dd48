"""Session construction and shared work folders.

Jobs that must write intermediate state (per-round snapshots, stream
checkpoints, catalog tables) put it under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, so state
written there survives the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced
    and skewed join partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:  # otherwise the cluster's own setting holds
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return sc.getCheckpointDir()


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only for local-mode sessions.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; this
    raises rather than fall back to a machine-local folder there.  A
    single-machine ``local[...]`` session without one gets a fresh
    temporary folder, since all its tasks share that machine.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        return checkpoint_root(spark)
    raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors (or call SparkContext.setCheckpointDir) before running jobs "
            "that keep intermediate state")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared checkpoint folder."""
    root = ensure_checkpoint_root(spark)
    return f"{root.rstrip('/')}/tessera/{name}-{uuid.uuid4().hex[:12]}"
