"""Session settings and the shared working folder.

Reports never start a session themselves; callers pass one in.  This module
offers a builder with the settings the reports are tuned for, and the one
place that decides where intermediate tables, stream progress and report
folders live.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the reports rely on.  Adaptive execution re-plans joins at run
# time (broadcasting a side whose real size turns out small, splitting skewed
# partitions of a join, coalescing small shuffle partitions); UTC keeps the
# feed's day boundaries at midnight UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task, for input splits and for shuffle partitions: large
# enough that per-task overhead stays small, small enough that a task's
# sort and aggregation buffers fit in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at one per ``TARGET_PARTITION_BYTES`` of input
    (and at least three per core); adaptive execution then coalesces those
    that turn out small and splits skewed ones, so the number only has to be
    large enough.  For 100 TB on 1000 executors of 8 cores this gives about
    400,000 partitions.
    """
    partitions = max(3 * total_cores, -(-int(input_bytes) // TARGET_PARTITION_BYTES), 8)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
    }


def build_session(app_name: str = "marquee", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """Return a session with RECOMMENDED_CONF plus ``conf`` applied.

    With ``input_bytes`` and ``total_cores`` the partition settings of
    ``scale_conf`` are added (``conf`` still wins).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_conf(input_bytes, total_cores) if input_bytes and total_cores else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate data.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a folder under
    the session's warehouse directory is used: the warehouse is where the
    cluster keeps its managed tables, so every executor can reach it.  A
    machine-local temporary folder is never used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that write data")
        path = f"{warehouse.rstrip('/')}/_marquee_work"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
