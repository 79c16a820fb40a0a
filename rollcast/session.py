"""Spark session settings and the shared work area for materialised outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for zone-less timestamps, adaptive execution for
# runtime join selection, partition coalescing and skew splitting, and shuffle partitions sized by bytes
# (adaptive execution coalesces the configured partition count down to about 256 MB each).
# Python call sites of expressions are not recorded: that takes several calls to the JVM for each of the thousands of
# expressions of a wide feature job, more time than the job itself.  Spark fixes this setting when a session starts, so
# sessions built elsewhere keep theirs.
SESSION_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rollcast", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Materialised outputs (tables, reports, bundles) of the jobs live below it, so every executor and a restarted driver
    can see them.  Only a local master, where all tasks share one machine, gets a folder of its own when none is set;
    on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="rollcast-run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh path below the checkpoint root for one job run."""
    path = "/".join([checkpoint_root(spark), "rollcast", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def source_path(spark: SparkSession, name: str, source_dir: str) -> str:
    """The lasting path of one output for one source folder: every run on that source finds it again."""
    return work_path(spark, name, uuid.uuid5(uuid.NAMESPACE_URL, source_dir).hex, unique=False)


def work_database(spark: SparkSession, source_dir: str) -> str:
    """The catalog database of one source folder's outputs, stored below the checkpoint root; sources never share a table."""
    name = f"rollcast_{uuid.uuid5(uuid.NAMESPACE_URL, source_dir).hex}"
    location = "/".join([checkpoint_root(spark), "rollcast", "warehouse", name])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
