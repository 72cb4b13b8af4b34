"""Spark session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feedlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All day and bucket boundaries are UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
SHUFFLE_PARTS = 1000


def bound_tasks(spark: SparkSession) -> None:
    """Let the number of tasks grow with the logs, not the rows of one task.

    Log rows take few bytes in Parquet but many in memory, so Spark's usual 128 MB of a file would be
    over ten million rows to group at once. Smaller sizes that the session has already are kept. Shuffles begin
    with many parts, which adaptive execution joins up to the given size.
    """
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in TASK_SIZES.items():
        if size(spark.conf.get(key)) > size(most):
            spark.conf.set(key, most)
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")) < SHUFFLE_PARTS:
        spark.conf.set(parts, SHUFFLE_PARTS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh
    scratch folder, so a cluster job never writes to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running feedlens jobs")
    root = tempfile.mkdtemp(prefix="feedlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
