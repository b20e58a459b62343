"""Session helpers: a configured local session and the shared work folder.

Jobs that persist intermediate tables or side outputs write them under one
shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (it must be on shared storage); a job picks its own
folder only in a local session without that setting, as in tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.sparkmine.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sparkmine")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a private folder.

    On a cluster a folder that only the driver sees would lose data, so there an
    unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="sparkmine-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written tables: ``spark.sparkmine.output.dir`` or beside the checkpoints."""
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        base = os.path.join(os.path.dirname(ckpt.rstrip("/")) or ckpt, "sparkmine-tables")
    return os.path.join(base.replace("file:", "", 1) if base.startswith("file:") else base, name)
