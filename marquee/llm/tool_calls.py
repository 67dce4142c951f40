"""Chat messages and tool calls as canonical JSON lines.

Calls and results arrive as separate rows, in any order.  They are joined by
call identifier, placed after the calls they depend on, checked against the
tools' argument schemas and written as JSON with sorted keys and no spaces.
The output has one row per message or call, so a conversation of any length is
never gathered in one place; sorting by (conv_id, turn, level, call_id) gives
its order.

Built from SQL functions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

# JSON types of a schema, as patterns of the type names that Spark gives to parsed values.
JSON_TYPES = {"string": "STRING", "integer": r"BIGINT|DECIMAL\(\d+,0\)", "number": r"BIGINT|DOUBLE|DECIMAL\(.*",
              "boolean": "BOOLEAN", "object": "OBJECT<.*", "array": "ARRAY<.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """(call_id, level) of calls (call_id, after): 0 without predecessors, else one more than the highest of them.

    ``after`` lists the calls that must come first; those that do not exist count as
    none.  Every round doubles how far each call looks back, so a chain of n calls takes
    log2(n) rounds.  Calls that wait for each other in a circle, or for one that does, get
    a null level.
    """
    calls = calls.where("call_id is not null")
    levels = stored(calls.select("call_id").distinct().withColumn("level", F.lit(0).cast("long")), "call-levels")
    # Pairs of calls with a path of exactly ``reach`` steps between them.
    links = stored(calls.select("call_id", F.explode("after").alias("after")).distinct()
                   .join(levels.select(F.col("call_id").alias("after")), "after", "left_semi"), "call-links")
    reach, total = 1, levels.count()
    while reach <= total and not links.isEmpty():
        # The longest path back from a call goes ``reach`` steps, and on from the best place that these lead to.
        further = (links.join(levels.withColumnRenamed("call_id", "after"), "after")
                   .groupBy("call_id").agg((F.max("level") + reach).alias("further")))
        levels = stored(levels.join(further, "call_id", "left").select("call_id", F.coalesce("further", "level").alias("level")), "call-levels")
        links = stored(links.join(links.select(F.col("call_id").alias("after"), F.col("after").alias("next")), "after")
                       .select("call_id", F.col("next").alias("after")).distinct(), "call-links")
        reach *= 2
    endless = links.select("call_id", F.lit(True).alias("endless")).distinct()
    return levels.join(endless, "call_id", "left").select("call_id", F.when(F.col("endless").isNull(), F.col("level")).alias("level"))


def _fits(arguments: Column, fields: Mapping[str, tuple[str, bool]]) -> Column:
    """Whether parsed ``arguments`` are an object with these fields (type, required) and no others."""
    names = F.json_object_keys(F.to_json(arguments))
    fits = names.isNotNull() & (F.size(F.array_except(names, F.array(*map(F.lit, fields)).cast("array<string>"))) == 0)
    for name, (kind, required) in fields.items():
        value = F.schema_of_variant(F.try_variant_get(arguments, f"$['{name}']", "variant"))
        fits &= F.coalesce(value.rlike(f"^({JSON_TYPES[kind]})$"), F.lit(not required))
    return F.coalesce(fits, F.lit(False))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame,
                 schemas: Mapping[str, Mapping[str, tuple[str, bool]]]) -> DataFrame:
    """Chat messages and linked tool calls, one canonical JSON line each.

    ``messages``: conv_id, turn, role, text.  ``calls``: conv_id, turn, call_id,
    name, arguments (JSON text), after (array of the calls it depends on, or null).
    ``results``: call_id, content.  ``schemas``: per tool, each argument's JSON type
    and whether it is required.

    Returns conv_id, turn, level (null for messages, which come first in their
    turn), call_id, status and json.  The status of a message is ``message``; of a
    call: ``ok``, ``circular``, ``unknown_tool``, ``bad_arguments`` or ``no_result``,
    the first that applies.  Arguments that are not JSON are written as null.  Of
    several results for a call the smallest text counts; a result without a call
    has no conversation and gives no row.  Repeated rows are kept.
    """
    said = messages.select(
        "conv_id", "turn", F.lit(None).cast("long").alias("level"), F.lit(None).cast("string").alias("call_id"),
        F.lit("message").alias("status"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("json"))
    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min("content").alias("result"), F.lit(True).alias("answered"))
    linked = (calls.withColumn("parsed", F.try_parse_json("arguments")).join(call_levels(calls), "call_id", "left")
              .join(answers, "call_id", "left"))
    fits = F.lit(False)
    for tool, fields in schemas.items():
        fits |= (F.col("name") == tool) & _fits(F.col("parsed"), fields)
    status = (F.when(F.col("level").isNull() & F.col("call_id").isNotNull(), "circular")
              .when(~F.coalesce(F.col("name").isin(*schemas), F.lit(False)), "unknown_tool")
              .when(~F.coalesce(fits, F.lit(False)), "bad_arguments")
              .when(F.col("answered").isNull(), "no_result").otherwise("ok"))
    line = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"),
                     {"ignoreNullFields": "false"})
    return said.unionByName(linked.select("conv_id", "turn", F.coalesce("level", F.lit(0)).alias("level"), "call_id",
                                          status.alias("status"), line.alias("json")))
