"""Session helpers: building a local session and locating shared folders.

Jobs that write tables or checkpoints need a folder every executor can reach.
They take it from the session, in this order: ``streamstar.warehouse.dir``;
``<spark.checkpoint.dir>/streamstar``; ``<spark.sql.warehouse.dir>/streamstar``.
On a cluster the last two name shared storage; nothing here invents a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "streamstar.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "streamstar", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    AQE is on so that joins against small dimensions become broadcast joins
    only after the runtime size of the small side is measured, and skewed
    shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, or an error."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            f"(or {WAREHOUSE_CONF}) to a folder all executors can reach")
    return path.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables and stream checkpoints."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    try:
        return checkpoint_dir(spark) + "/streamstar"
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/streamstar"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused, never deleted."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
