"""Arg-max per key as an aggregate.

Choosing one row per key ("the latest update of each title", "the best
episode of each series") with a window sorts every row of a key inside one
task, which stalls on a key that holds a large share of the data.  Here the
choice is ``min`` over a struct whose leading fields encode the order, an
ordinary aggregate: Spark computes it partially in every map task, so each
task ships at most one row per key to the shuffle whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ascending_key(df: DataFrame, name: str, direction: str) -> list[Column]:
    """Struct fields that sort ascending in the wanted order, nulls last."""
    c = F.col(name)
    fields = [c.isNull()]
    if direction == "asc":
        return fields + [c]
    kind = df.schema[name].dataType
    if isinstance(kind, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return fields + [-c.cast("long")]
    if isinstance(kind, (T.DoubleType, T.FloatType, T.DecimalType)):
        return fields + [-c]
    if isinstance(kind, T.DateType):
        return fields + [-F.unix_date(c)]
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return fields + [-F.unix_micros(c.cast("timestamp"))]
    raise TypeError(f"cannot order {name} ({kind.simpleString()}) descending in an arg-max")


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
                 values: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the ``values`` of the row first in ``order``.

    ``order`` lists ``(column, "asc" | "desc")`` pairs; nulls sort last in
    both directions.  The order should end in a unique column so that the
    chosen row is determined.
    """
    fields = []
    for i, (name, direction) in enumerate(order):
        for j, part in enumerate(_ascending_key(df, name, direction)):
            fields.append(part.alias(f"o{i}_{j}"))
    fields += [F.col(v).alias(f"v_{v}") for v in values]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("best"))
    return best.select(*keys, *[F.col(f"best.v_{v}").alias(v) for v in values])
