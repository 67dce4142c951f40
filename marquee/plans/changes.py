"""Comparing two deliveries of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _by_key(df: DataFrame, key: str, side: str) -> DataFrame:
    """One row per key with all other columns in a struct named ``side``.

    Repeated rows count once; of different rows with one key the smallest counts.
    """
    values = F.struct(*[F.col(c) for c in df.columns if c != key])
    return df.groupBy(key).agg(F.min(values).alias(side))


def table_changes(old: DataFrame, new: DataFrame, key: str = "tconst") -> DataFrame:
    """The keys that differ between two deliveries with the same columns.

    ``change`` is ``added`` (only in ``new``), ``removed`` (only in ``old``) or
    ``changed``; ``changed_columns`` names the columns that differ, in table order, and
    is empty unless changed.  Values are compared as stored; null equals null.  Rows
    without a key are left out.
    """
    def differs(name: str) -> Column:
        return F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), F.lit(name))

    both = _by_key(old, key, "old").join(_by_key(new.select(old.columns), key, "new"), key, "full").where(F.col(key).isNotNull())
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    names = F.array_compact(F.array(*[differs(c) for c in old.columns if c != key]))
    changes = both.select(
        key, F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.when(in_both, names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return changes.where("change != 'changed' or size(changed_columns) > 0")
