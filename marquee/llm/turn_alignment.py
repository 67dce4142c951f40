"""The cheapest way to make a conversation's turns alternate.

Turns may be deleted, given the other role or kept, and empty turns inserted, until
the roles read: perhaps a system turn, then user and assistant in turn, ending with
the assistant.  For every length that such a sequence can have there is one text of
role letters, and the turns are aligned with it as words are in an edit distance
(Wagner and Fischer).  A repair found by walking the turns once bounds the cost, and
with it how far an alignment may stray from the diagonal (Ukkonen's band).  Of equally
cheap alignments the one whose edits spell the smallest text counts.

A turn is one letter: ``u``, ``a``, ``s`` or ``o`` for its role (user, assistant,
system, other), in upper case if its text is cut off, or ``x`` if it must go.
"""

from __future__ import annotations

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# Turns aligned in one table.  Longer conversations are done in pieces, from the last to the first.
PIECE = 200

# Role written last ("" before the first) -> role that follows.
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
# What a repaired piece may cost more than the walk below because it must start or end with another role.
SLACK = 20


def _walked_cost(turns: str) -> int:
    """Cost beyond the deletions that must be of one simple repair: rerole or delete what does not fit."""
    sound = [t for t in turns if t.islower() and t != "x"]
    cost, wanted = 0, "u"
    for turn, after in zip(sound, [*sound[1:], ""]):
        if turn == wanted:
            wanted = NEXT[wanted]
        elif after == NEXT[wanted]:
            cost, wanted = cost + REROLE, NEXT[wanted]
        else:
            cost += DELETE
    return cost


def _letter(left: int, last: str) -> str:
    """First of ``left`` alternating roles that end with ``last``."""
    return last if left % 2 else NEXT[last]


def _table(turns: str, last: str) -> list[dict[int, int]]:
    """Per turn i and length j: the least cost to turn ``turns[i:]`` into j alternating roles that end with ``last``."""
    spare = _walked_cost(turns) + SLACK
    table: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
    must_stay = may_stay = 0
    for i in range(len(turns), -1, -1):
        below = table[i + 1] if i < len(turns) else {}
        turn = turns[i:i + 1]
        must_stay += turn != "" and turn.islower() and turn != "x"
        may_stay += turn != "" and turn != "x"
        for j in range(max(0, must_stay - spare // DELETE), may_stay + spare // INSERT + 1):
            ways = [] if turn else [INSERT * j]
            if turn and j in below:
                ways.append(DELETE + below[j])
            if j and j - 1 in table[i]:
                ways.append(INSERT + table[i][j - 1])
            if j and turn and turn != "x" and j - 1 in below:
                ways.append(_keep_cost(turn, _letter(j, last)) + below[j - 1])
            if ways:
                table[i][j] = min(ways)
    return table


def _keep_cost(turn: str, role: str) -> int:
    return CUT_OFF * turn.isupper() + REROLE * (turn.lower() != role)


def _edits(turns: str, last: str, table: list[dict[int, int]], i: int, j: int) -> str:
    """The smallest text of edits among the cheapest from (i, j) to the end of ``turns``."""
    edits = []
    while i < len(turns) or j:
        cost = table[i][j]
        if i < len(turns) and table[i + 1].get(j, cost) + DELETE == cost:
            edits.append("D")
            i += 1
        elif j and table[i].get(j - 1, cost) + INSERT == cost:
            edits.append("I")
            j -= 1
        else:
            edits.append("K" if turns[i].lower() == _letter(j, last) else "R")
            i, j = i + 1, j - 1
    return "".join(edits)


def _cheapest(turns: str, before: str, tables: dict[str, list[dict[int, int]]], rest: dict[str, tuple[int, str]]) -> tuple[int, str]:
    """Cost and edits from this piece on, after a turn of role ``before``.

    ``rest``: role that this piece ends with -> cost and edits of all later pieces.
    """
    # Where the turns begin that are aligned: at the first, or behind a system turn that is kept.
    starts = [(0, 0, "", before)]
    if before == "":
        starts += [(i + 1, DELETE * i + _keep_cost(t, "s"), "D" * i + "K", "s") for i, t in enumerate(turns) if t.lower() == "s"]
    ways = []
    for i, paid, edits, role in starts:
        if role in rest:
            ways.append((paid + DELETE * (len(turns) - i) + rest[role][0], i, edits, role, 0))
        for last, table in tables.items():
            ways += [(paid + cost + rest[last][0], i, edits, last, j) for j, cost in table[i].items()
                     if j and _letter(j, last) == NEXT[role]]
    least = min(way[0] for way in ways)
    return least, min(
        edits + (_edits(turns, last, tables[last], i, j) if j else "D" * (len(turns) - i)) + rest[last][1]
        for cost, i, edits, last, j in ways if cost == least)


def align(turns: str) -> tuple[int, str]:
    """The least cost to repair ``turns`` and the edits: D(elete), I(nsert), K(eep), R(erole)."""
    rest = {"": (0, ""), "a": (0, "")}
    for end in range(len(turns), 0, -PIECE):
        piece = turns[max(0, end - PIECE):end]
        tables = {last: _table(piece, last) for last in ("a", "u") if last in rest}
        befores = ("",) if end <= PIECE else NEXT
        rest = {before: _cheapest(piece, before, tables, rest) for before in befores}
    return rest[""]
