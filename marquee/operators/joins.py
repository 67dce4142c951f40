"""Equi-joins to a dimension table with the hot keys split off.

A fact table joined to a dimension on a key that one value dominates (one
person holding a large share of all credits) sends all of that value's rows
to one task of a shuffle join.  ``split_hot_key_join`` finds the values
holding more than ``share`` of the fact rows with a frequent-items summary
(at most ``1 / share`` candidates, so the list has a proven size bound).
Their rows stay where they are and meet their dimension rows by broadcast;
only the other rows go through a shuffle join.  The facts are scanned once for
either part, as the keys are filters that reach the scan.

The dimension's key must be unique (as catalogue keys are), which bounds the
broadcast side to one row per candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys above this share of the fact rows are joined by broadcast.
DEFAULT_HOT_SHARE = 0.001


def hot_values(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Candidate values of ``key`` above ``share`` of the rows (every such value
    is included; a few rarer ones may be too), one row each."""
    items = df.select(key).stat.freqItems([key], share)
    return items.select(F.explode(f"{key}_freqItems").alias(key)).where(F.col(key).isNotNull()).distinct()


def hot_list(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """``hot_values`` as a list, at most ``1 / share`` long.

    The summary may differ from run to run, so whoever treats hot and other keys
    apart must read it once.
    """
    return sorted(row[0] for row in hot_values(df, key, share).collect())


def split_hot_key_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                       share: float = DEFAULT_HOT_SHARE, hot: Sequence | None = None) -> DataFrame:
    """``facts.join(dim, key, how)`` with the hot values of ``key`` joined by broadcast.

    ``how`` is ``inner`` or ``left`` (facts kept when the dimension has no row).
    ``hot`` may hold candidate values found upstream (for example on the raw
    table before ``facts`` was narrowed); by default they are found on
    ``facts``.  Any candidates give the same result; the bound on their
    number is what keeps the broadcast small.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    is_hot = F.col(key).isin(list(hot_list(facts, key, share) if hot is None else hot))
    joined = (facts.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
              .unionByName(facts.where(~is_hot).join(dim, key, how)))
    if how == "left":
        # Null keys find nothing, so they need not meet in one task.
        joined = joined.unionByName(facts.where(F.col(key).isNull()), allowMissingColumns=True)
    return joined
