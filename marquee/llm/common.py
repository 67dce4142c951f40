"""Helpers shared by the corpus operators: words, stored tables, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir, new_run_dir

# Separators around words of letters and digits: every ASCII byte but 0-9 and
# a-z.  Bytes above 0x7F belong to other scripts' letters and stay.
_LETTERS_ONLY = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it read back.

    Used where several steps need the same rows: they are computed once, and a
    lost executor costs a re-read of one file.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_once(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of ``df`` by ``key``, so that later joins on ``key`` leave them where they are.

    A checkpoint written by an adaptive plan forgets how its rows are dealt, so this one
    plan is not adaptive.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(parts, key).sortWithinPartitions(key).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def lower_ascii(text: Column) -> Column:
    """Text with A-Z (and no other letter) in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of letters and digits, as UTF-8."""
    return text.encode("utf-8", "replace").lower().translate(_LETTERS_ONLY).split() if text else []


def row_key(doc_id: Column, text: Column) -> Column:
    """A non-null key that only rows with the same identifier and text share."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("null")), F.sha2(F.coalesce(text, F.lit("")), 256))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys`` (column ``__key``), each key once.

    The join and the removal of repeated rows share one shuffle of the texts.
    """
    return (docs.withColumn("__key", row_key(docs["doc_id"], docs["text"]))
            .join(keys.select("__key"), "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns))
