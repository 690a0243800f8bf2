"""Spark session settings shared by the command-line jobs and the tests."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "citeweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors share.

    It is the one the cluster names in ``spark.checkpoint.dir``.  A local
    session without the setting gets a temporary folder of its own; on a
    cluster that would leave parts of a table on every executor's disk, so the
    setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="citeweave-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder.

    For an intermediate table that several branches of one job read: the
    branches then scan the stored table (with column pruning and pushed
    filters) instead of each recomputing it, and a lost executor re-reads
    the stored table rather than replaying the whole plan.  The table goes
    to a fresh sub-folder of ``spark.checkpoint.dir``, never to executor-local
    disk; it is computed by one job, unlike an eager ``checkpoint()`` of an
    uncached plan, which runs the plan twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_made: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """The path of a new folder for an intermediate table; no other run, past or present, has the same."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    return path


def remove_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process made, once no result reads them any more."""
    jvm = spark.sparkContext._jvm
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
