"""Relational building blocks of the reports, as named, parameterised operators.

Each is one or two built-in DataFrame calls; naming them keeps the reports
readable and lets each be checked on its own.  Semantics worth knowing:
comparisons are case-sensitive and null never satisfies them; ``drop``
after a join removes every column of that name; ascending order puts nulls
first and descending order puts them last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k


def project_columns(df: DataFrame, *names: str) -> DataFrame:
    """Keep ``names``, in that order."""
    return df.select(*names)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove ``names`` (after a join, both columns of a shared name)."""
    return df.drop(*names)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` differs from ``value``; null fails, as in SQL."""
    return df.where(F.col(column) != F.lit(value))


def filter_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column < high`` (half-open)."""
    c = F.col(column)
    return df.where((c >= F.lit(low)) & (c < F.lit(high)))


def filter_threshold_and(df: DataFrame, column: str, threshold, predicate: Column) -> DataFrame:
    """Rows with ``column > threshold`` that also satisfy ``predicate``."""
    return df.where((F.col(column) > F.lit(threshold)) & predicate)


def filter_known_years(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every column is known and non-zero (zero-filled years drop)."""
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull() & (F.col(name) != 0)
    return df.where(condition)


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Nulls in numeric columns replaced by ``value``; other columns untouched."""
    return df.na.fill(value)


def count_by_group(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key as ``count``; null is a key like any other."""
    return df.groupBy(*keys).count()


def bottom_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The ``k`` first rows in ascending order (the order given), ordered."""
    return top_k(df, order_by, k)


def reorder_limited(limited: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Re-sort an already limited result and keep its first ``k`` rows."""
    return top_k(limited, order_by, k)
