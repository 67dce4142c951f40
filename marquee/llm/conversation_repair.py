"""Finding and repairing damaged conversations.

Turns get lost, emptied, cut off, delivered twice or filed under the wrong role.
Each conversation is reduced to one letter per turn, aligned with the nearest sound
order of roles (see ``turn_alignment``), and written anew with the edits applied.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import stored
from marquee.llm.turn_alignment import NEXT, align

INK = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"

PLAN = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
WRITTEN = T.ArrayType(T.StructType([T.StructField("position", T.IntegerType()), T.StructField("place", T.IntegerType()),
                                    T.StructField("new_role", T.StringType())]))


def _text(value: Column) -> Column:
    """The value as text; null counts as one space."""
    return F.coalesce(value.cast("string"), F.lit(" "))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with what is wrong with each: chat, conv_id, place, turn, role, text, follows, fault.

    ``turns`` holds conv_id, turn, role and text.  ``place`` counts from 1 in order of
    turn (null first), role and text.  ``fault`` is the first that applies of ``blank``
    (only white space), ``duplicate`` (an earlier turn has the same role and text) and
    ``truncated`` (no full stop, exclamation or question mark at the end), else null.
    ``follows`` tells whether the turn may follow the one before it by role, and
    ``new_turn`` whether its number is a new one.  ``chat`` stands for ``conv_id`` and
    is never null.  A conversation is sorted by one task, which spills as needed.
    """
    rows = turns.select(F.coalesce(F.concat(F.lit("="), turns["conv_id"].cast("string")), F.lit("")).alias("chat"), turns["conv_id"],
                        turns["turn"], _text(turns["role"]).alias("role"), _text(turns["text"]).alias("text"))
    in_order = Window.partitionBy("chat").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("chat", "role", "text").orderBy("place")
    pair = F.concat(F.substring(F.lag("role").over(in_order), 1, 1), F.substring("role", 1, 1))
    fault = (F.when(~F.col("text").rlike(INK), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(SENTENCE_END), "truncated"))
    return (rows.withColumns({"place": F.row_number().over(in_order), "follows": pair.isin("su", "ua", "au"),
                              "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))})
            .withColumn("fault", fault))


@F.pandas_udf(PLAN)
def _aligned(turns: pd.Series) -> pd.DataFrame:
    cheapest = lru_cache(100_000)(align)
    return pd.DataFrame([cheapest(t) for t in turns], columns=["cost", "audit"])


def repair_plans(numbered: DataFrame) -> DataFrame:
    """Per conversation of ``numbered_turns``: what is wrong with it and the cheapest repair.

    chat, conv_id, gaps (turn numbers missing between the least and the greatest), blank,
    duplicate, truncated, illegal (turns whose role may not follow the one before),
    cost, and audit: one letter per edit, D(elete), I(nsert), K(eep) or R(erole).  Only
    one letter per turn is gathered here, never the texts.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("u", "a", "s"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    counts = [F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count(F.when(F.col("new_turn"), 1))
    plans = (numbered.withColumn("code", code).groupBy("chat").agg(
        F.first("conv_id").alias("conv_id"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *counts,
        F.count(F.when(~F.col("follows"), 1)).alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "").alias("code"))
        .withColumn("plan", _aligned("code")))
    return plans.select("chat", "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit", "code")


@F.pandas_udf(WRITTEN)
def _written(audits: pd.Series, codes: pd.Series) -> pd.Series:
    """The turns of each repaired conversation: position, place of the original turn or null, role if it is new."""

    def turns(audit: str, code: str) -> list[dict]:
        out, place, role = [], 0, ""
        for edit in audit:
            place += edit != "I"
            if edit == "D":
                continue
            role = "s" if edit == "K" and role == "" and code[place - 1].lower() == "s" else NEXT[role]
            out.append({"position": len(out) + 1, "place": None if edit == "I" else place,
                        "new_role": None if edit == "K" else {"u": "user", "a": "assistant"}[role]})
        return out

    return pd.Series([turns(a, c) for a, c in zip(audits, codes)])


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: chat, conv_id, position, turn, role and text.

    Turns that were put in have no turn number and an empty text.
    """
    edits = (plans.select("chat", "conv_id", F.explode(_written("audit", "code")).alias("edit"))
             .select("chat", "conv_id", "edit.*"))
    return (edits.join(numbered.select("chat", "place", "turn", "role", "text"), ["chat", "place"], "left")
            .select("chat", "conv_id", "position", "turn", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``repair_plans`` and ``repaired_turns`` of a table with conv_id, turn, role and text.

    Null roles and texts count as one space, other columns are left out, repeated rows
    are duplicates, and an empty table gives no rows.
    """
    numbered = stored(numbered_turns(turns), "numbered-turns")
    plans = stored(repair_plans(numbered), "repair-plans")
    return plans, repaired_turns(numbered, plans)
