"""Session helpers: time zone, shared state folder, table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All jobs compute in UTC; the session zone decides how timestamps print and parse."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def state_root(spark: SparkSession) -> str:
    """Folder for job outputs, stream checkpoints and lineage cuts.

    It is the session's ``spark.checkpoint.dir``, which on a cluster must name shared
    storage.  Only a local session without that setting gets a private folder, created
    once per session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="contentlens-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job run under the state root; ``key`` makes reruns land in the same place."""
    return os.path.join(state_root(spark), job, key or uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or an object store alike)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
