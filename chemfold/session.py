"""Session helpers: building a session and locating shared scratch space.

Jobs that cut lineage or store stage tables write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared by all
executors (HDFS, S3, a network mount).  Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RUNS_CONF = "chemfold.runs.dir"


def build_session(app_name: str = "chemfold", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def runs_root(spark: SparkSession) -> str:
    """Folder holding run directories: ``chemfold.runs.dir`` or ``<checkpoint>/chemfold-runs``."""
    configured = spark.conf.get(RUNS_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_root(spark), "chemfold-runs")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh run directory, unique per call, under the shared runs root."""
    return os.path.join(runs_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
