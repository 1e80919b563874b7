"""Spark session construction and the shared working folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces
# partitions at run time, skew-join splitting handles hot keys, ANSI mode turns
# silent overflow into errors, and the session time zone is fixed so that
# timestamps without a zone are read and written unchanged.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lodestar", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, leave ``master`` unset so that spark-submit decides. Size
    ``shuffle_partitions`` to the data: at the 100 TB scale about
    total shuffle bytes / 200 MB; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if session.sparkContext.master.startswith("local"):
        shared_dir(session)
    return session


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by the whole cluster, where jobs keep tables they write.

    It is the session's ``spark.checkpoint.dir``. Only where that is unset in a
    local run does the library pick a fresh folder of its own and register it as
    the checkpoint folder, so that later calls agree. On a cluster, where
    executors can't share such a folder, it must be set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
    local = tempfile.mkdtemp(prefix="lodestar-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def job_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared folder for one job's durable output."""
    return f"{shared_dir(spark)}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run's scratch output."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so that any cluster file system works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically publish a finished folder under its final name (Hadoop rename)."""
    jvm = spark.sparkContext._jvm
    jsrc = jvm.org.apache.hadoop.fs.Path(src)
    fs = jsrc.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parent = jvm.org.apache.hadoop.fs.Path(dst).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jvm.org.apache.hadoop.fs.Path(dst)))
