"""Spark session settings and shared scratch locations.

Every job in this package runs on a session pinned to UTC with adaptive query
execution on, so that shuffle partitions are coalesced at run time, skewed join
partitions are split, and a join side that turns out small is broadcast only
after its size has been measured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "weatherline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, conf[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir``, or from a checkpoint directory set
    on the SparkContext. On a cluster nothing falls back to a machine-local
    folder: if neither is set, this raises. In local mode the machine is the
    whole cluster, so a fresh temporary folder is used and recorded.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running stateful jobs")
        root = tempfile.mkdtemp(prefix="weatherline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it several times.

    The rows are checkpointed to the shared checkpoint folder, which cuts the
    lineage: later branches read the stored rows instead of repeating the
    upstream work (parsing every JSON value, say), and a lost executor does
    not send the job back to the raw input. Pass the narrowest projection.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/weatherline/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as a table in the shared checkpoint folder.

    Later steps read the table instead of repeating the work, a lost executor
    costs no more than the tasks that ran on it, and the planner knows the
    table's size when it chooses how to join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
