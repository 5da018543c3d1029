"""Spark session construction and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "examflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, Arrow, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Documents may repeat a member name; the last one counts.
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        # Stages kept in the checkpoint folder go once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir; a private one only for a local session without it.

    The configured folder itself is returned (not the per-application subfolder Spark creates inside
    it), so a rerun in a new application finds the tables an earlier run wrote.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get()
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="examflow-checkpoints-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder for a job over one input folder, under the shared checkpoint root.

    The folder name carries a digest of the input path, so reruns over the same inputs find their
    earlier output (and skip or overwrite it), while runs over other inputs never mix with it.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/examflow/{job}/{digest}"
