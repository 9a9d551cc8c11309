"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (prepared features, cached aggregates,
queues, run metrics) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster so a
lost executor never takes written results with it. Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(app_name: str = "contentscope", master: str | None = "local[*]",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session tuned for these jobs: AQE on (coalescing, skew joins), UI off, UTC dates, Arrow on.

    ``master`` is any Spark master URL; ``None`` keeps the one given by
    ``spark-submit``. Shuffle partitions should be raised on a cluster so one
    partition holds roughly the advisory size of post-shuffle data.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    return (
        builder
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, from the session's settings.

    Falls back to a private temporary folder only for a local master, as in
    tests; a cluster session without ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "written tables survive the loss of an executor")
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="contentscope-")
        sc.setCheckpointDir(os.path.join(_LOCAL_WORK_DIRS[key], "checkpoints"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location for one written table of this run."""
    return f"{checkpoint_dir(spark)}/contentscope/{name}-{uuid.uuid4().hex[:12]}"
