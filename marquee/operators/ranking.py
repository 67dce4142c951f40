"""Ordering, top-k and numbering operators.

Per-group top-n is a ``row_number`` window compared with a literal, which
Spark plans as a ``WindowGroupLimit`` on both sides of the shuffle: every
map task keeps only its best ``n`` rows per group before anything moves, so
a group holding a third of the data still ships only ``n`` rows per task.
Global top-k is ``orderBy`` next to ``limit`` (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.lineage import materialise


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                  name: str = "top", kind: str = "int") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in the given order.

    The order must end in a unique key so that numbers are determined.
    ``kind`` is ``long`` where a group may hold over two thousand million rows.
    A window would sort each whole group inside one task.  Instead the rows
    are range-partitioned on (group, order), so a group holding a large
    share of the data spans many tasks of about equal size; each task
    numbers its rows, and each (task, group) slice is offset by the rows of
    the same group in earlier tasks, taken from a per-slice count (one row
    per group per task, so that table stays small).

    The range-partitioned rows feed both the per-slice counts and the final
    join, and range partitioning samples its bounds each time it runs, so
    they are materialised once in the checkpoint folder first.
    """
    keys = [F.col(c) for c in partition_by] + _cols(order_by)
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_row_id", F.monotonically_increasing_id()))
    placed = materialise(placed.withColumn("_slice", F.shiftright("_row_id", 33))
                         .withColumn("_index", F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))))
    earlier = (Window.partitionBy(*partition_by).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    slices = (placed.groupBy(*partition_by, "_slice")
              .agg(F.count("*").alias("_rows"), F.min("_index").alias("_first"))
              .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    # A null group is a group too, so its slices must meet it: null-safe equality.
    renamed = slices.select(*[F.col(c).alias(f"_s_{c}") for c in partition_by],
                            F.col("_slice").alias("_s_slice"), "_first", "_offset")
    same = [placed[c].eqNullSafe(renamed[f"_s_{c}"]) for c in partition_by]
    same.append(placed["_slice"] == renamed["_s_slice"])
    numbered = placed.join(renamed, same, "inner").drop(
        *[f"_s_{c}" for c in partition_by], "_s_slice")
    position = (F.col("_offset") + F.col("_index") - F.col("_first") + 1).cast(kind)
    return numbered.withColumn(name, position).drop("_row_id", "_slice", "_index", "_first",
                                                    "_offset")


def top_n_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                    n: int, name: str = "top") -> DataFrame:
    """Keep the first ``n`` rows of every group, numbered in ``name``.

    ``row_number`` compared with a literal lets Spark cut every group to
    ``n`` rows in each map task before the shuffle, so hot groups cost at
    most ``n`` rows per task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_cols(order_by))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(int(n)))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in the given order, ordered."""
    return df.orderBy(*_cols(order_by)).limit(int(k))


def top_k_ranked(df: DataFrame, order_by: Sequence[Column | str], k: int,
                 name: str = "rank") -> DataFrame:
    """``top_k`` plus a 1-based position column ``name``.

    The numbering window has no partition, but it runs after the limit, so
    it sees at most ``k`` rows.
    """
    limited = top_k(df, order_by, k)
    w = Window.orderBy(*_cols(order_by))
    return limited.withColumn(name, F.row_number().over(w)).orderBy(name)


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """A bounded, ordered preview of a result: its first ``n`` rows."""
    return top_k(df, order_by, n)
