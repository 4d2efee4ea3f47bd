"""Filesystem helpers that work on any Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def require_absent(spark: SparkSession, paths: list[str]) -> None:
    """Raise ``FileExistsError`` naming every path that already exists; nothing is touched."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"destination already exists: {', '.join(taken)}")


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder on this machine is taken
    and registered as the checkpoint directory (a local session has no other
    machine to share with). On a cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="duoscore-checkpoints-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared scratch root."""
    return f"{shared_scratch_root(spark)}/duoscore/{label}-{uuid.uuid4().hex}"
