"""Repairs of conversations against a search over all edits, turn by turn."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest

from marquee.llm import turn_alignment
from marquee.llm.turn_alignment import NEXT


def cheapest(turns: str) -> tuple[int, str]:
    """All edits at every turn, with at most four insertions in a row."""

    @lru_cache(None)
    def best(i: int, role: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and role in ("", "a") else []
        if inserted < 4:
            cost, edits = best(i, NEXT[role], inserted + 1)
            ways.append((cost + 5, "I" + edits))
        if i < len(turns):
            cost, edits = best(i + 1, role, 0)
            ways.append((cost + 2, "D" + edits))
            if turns[i] != "x":
                own, cut = turns[i].lower(), 5 * turns[i].isupper()
                for to in {NEXT[role]} | ({"s"} if own == "s" and role == "" else set()):
                    cost, edits = best(i + 1, to, 0)
                    ways.append((cost + cut + (own != to), ("K" if own == to else "R") + edits))
        return min(ways, default=(10 ** 9, ""))

    for i in range(len(turns), 0, -20):
        for role in NEXT:
            best(i, role, 0)
    return best(0, "", 0)


@pytest.mark.parametrize("piece", [200, 3, 1])
def test_cheapest_edits(monkeypatch, piece):
    monkeypatch.setattr(turn_alignment, "PIECE", piece)
    dice = random.Random(piece)
    for _ in range(1500):
        turns = "".join(dice.choice(dice.choice(["ua", "uaUAsSoOx", "uuax", "x", "UAS"])) for _ in range(dice.randint(0, 12)))
        assert turn_alignment.align(turns) == cheapest(turns), turns


def test_long_conversation():
    dice = random.Random(2)
    turns = "".join(t if dice.random() > 0.2 else dice.choice("uaxUAso") for t in "ua" * 350)
    assert turn_alignment.align(turns) == cheapest(turns)
