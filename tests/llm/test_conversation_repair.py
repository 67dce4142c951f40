"""Repair of conversations with odd rows.  The turns are made up for the test."""

from __future__ import annotations

from marquee.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string"


def test_repair(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."),
            (1, 4, "user", "And"), (1, 9, "user", "More?"), (1, 10, "user", "Yes. "),
            (None, None, None, None), (None, None, "user", "Why?"), (2, 5, "user", "\n\t"), (3, 1, "assistant", "Ä" * 200_000 + "!")]
    turns = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(3)
    plans, repaired = repair_conversations(turns)
    assert {r.conv_id: tuple(r)[2:9] for r in plans.collect()} == {
        1: (5, 0, 1, 1, 3, 5, "KKKDDKR"), None: (0, 1, 0, 0, 1, 4, "DD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D")}
    said = sorted((r.position, r.turn, r.role, r.text) for r in repaired.collect())
    assert said == [(1, 0, "system", "Be kind."), (2, 1, "user", "Hi!"), (3, 3, "assistant", "Hello."), (4, 9, "user", "More?"),
                    (5, 10, "assistant", "Yes. ")]


def test_inserted_turns(spark):
    """Two cut-off turns in a row cost as much to delete; a lone question is answered by an empty turn only if that is cheaper."""
    turns = spark.createDataFrame([(1, i, r, "Yes.", 0, "") for i, r in enumerate(["user", "assistant", "assistant", "user"])], SCHEMA)
    plans, repaired = repair_conversations(turns)
    assert plans.first().duplicate == 2 and plans.first().audit == "KKDD" and repaired.count() == 2
    assert repair_conversations(turns.limit(0))[1].collect() == []
