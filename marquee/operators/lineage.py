"""Materialising a DataFrame once, in the shared checkpoint folder.

Used where a plan must read the same rows twice and recomputing them could
differ (range partitioning samples its bounds on every run), and to keep the
plans of iterative jobs from growing with their rounds.  The checkpoint is
reliable (written to ``spark.checkpoint.dir``), so a lost executor costs a
re-read, not a recomputation from the start.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from marquee.session import ensure_checkpoint_dir


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint folder and return the copy.

    Writing a checkpoint runs the plan a second time unless its rows are
    held, so they are persisted for the two passes and released after.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist()
    copy = held.checkpoint(eager=True)
    held.unpersist()
    return copy


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    It does so once the plans that wrote them are collected as garbage, which a mostly
    idle JVM puts off; many rounds would fill the executors' disks meanwhile.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
