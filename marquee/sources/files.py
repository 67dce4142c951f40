"""File-system operations through Hadoop's FileSystem API.

Jobs that must publish a folder atomically, or skip a folder already
complete, ask the cluster's file system (HDFS, object store or local)
through the session's Hadoop configuration, so the same code works
wherever ``spark.checkpoint.dir`` points.  Only metadata crosses to the
Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds the success marker of a finished Spark write."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; atomic for a folder on HDFS and local disks."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it is missing)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def delete(spark: SparkSession, folder: str, only_if_empty: bool = False) -> None:
    """Remove a folder that the caller made; with ``only_if_empty``, not if it holds anything."""
    fs, p = _fs_and_path(spark, folder)
    if fs.exists(p) and not (only_if_empty and fs.listStatus(p)):
        fs.delete(p, True)
