"""Tables replaced atomically by writing numbered versions.

A table folder holds one sub-folder per version, ``v=<n>``.  A version is
written completely (Spark's commit protocol ends it with ``_SUCCESS``)
before readers can pick it, and readers always take the highest complete
version, so a reader never sees a half-written table and a failed write
leaves the previous version current.  Writing version ``n`` again replaces
only that version, which makes replays of a streaming batch idempotent.
Old versions are left for the operator's retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources.files import child_names, is_complete


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version}"


def _started_versions(spark: SparkSession, table_dir: str) -> list[int]:
    return [int(name[2:]) for name in child_names(spark, table_dir) if name.startswith("v=") and name[2:].isdigit()]


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(n for n in _started_versions(spark, table_dir) if is_complete(spark, version_path(table_dir, n)))


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    """Highest complete version, optionally only among versions below ``below``."""
    for n in sorted(_started_versions(spark, table_dir), reverse=True):
        if (below is None or n < below) and is_complete(spark, version_path(table_dir, n)):
            return n
    return None


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write ``df`` as version ``version`` (replacing an earlier attempt at it)."""
    df.write.mode("overwrite").parquet(version_path(table_dir, version))


def read_version(spark: SparkSession, table_dir: str, schema: T.StructType,
                 version: int | None) -> DataFrame:
    """A version of the table, or an empty table of ``schema`` when there is none."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_dir, version))


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The table's highest complete version."""
    return read_version(spark, table_dir, schema, latest_version(spark, table_dir))


def publish(spark: SparkSession, df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the next version and return its number."""
    current = latest_version(spark, table_dir)
    version = 0 if current is None else current + 1
    write_version(df, table_dir, version)
    return version
