"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every reviewlake job relies on.  UTC keeps month and day
# boundaries independent of the machine; AQE re-plans joins and shuffle
# partition counts from runtime sizes (including skewed join partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reviewlake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None,
                  fallback_checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``fallback_checkpoint_dir`` is used for checkpoints only when the
    cluster's configuration names no ``spark.checkpoint.dir``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if fallback_checkpoint_dir and not _configured_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback_checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder in effect: the configured one, else the one set
    on the context (a subfolder of what was passed to ``setCheckpointDir``)."""
    return (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or published tables put them here, so
    every executor can read them back after a lost task or a restart.
    """
    path = _configured_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors (for example an HDFS or object-store path)")
        # Local mode runs every task on this machine, so a local folder is
        # shared by all of them; the context remembers it for later jobs.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlake-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder path under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
