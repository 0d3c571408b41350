"""Session helpers: building a session and finding the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.lottoflow.outputDir"


def build_session(master: str = "local[*]", app_name: str = "lottoflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE on, UTC, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:  # else the cluster's own setting holds
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured, because a machine-local folder
    does not survive the loss of an executor. In local mode an unset folder is
    replaced by a fresh temporary one so that single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lottoflow jobs")
        configured = tempfile.mkdtemp(prefix="lottoflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Folder for a job's tables: below ``spark.lottoflow.outputDir`` if set, else beside the checkpoints.

    Each input folder gets its own, so runs over different tables never mix.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "lottoflow-tables")
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(root, source, name)
