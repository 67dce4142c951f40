"""Probabilistic automata learned from example strings by merging states.

The examples form a prefix tree with a count for every branch.  States are then
merged wherever what follows them could, given the counts, come from the same
distribution (a Hoeffding test on every branch below).  What stays is a small
automaton of the examples' format: fixed prefixes as chains, random parts as loops.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

# Error rate of the test that two states differ; smaller merges more.
ALPHA = 0.01
# Characters that a state may see; one that it never saw gets a share of 1 in this number of a single example.
ALPHABET = 128

END = ""


def _prefix_tree(examples: Iterable[str]) -> tuple[list[dict[str, int]], list[dict[str, int]]]:
    """Per state: how often each character (or ``END``) follows, and the state it leads to."""
    counts, targets = [{}], [{}]
    for text in examples:
        state = 0
        for char in text:
            counts[state][char] = counts[state].get(char, 0) + 1
            if char not in targets[state]:
                targets[state][char] = len(counts)
                counts.append({})
                targets.append({})
            state = targets[state][char]
        counts[state][END] = counts[state].get(END, 0) + 1
    return counts, targets


def learn(examples: Iterable[str], alpha: float = ALPHA) -> list[dict[str, tuple[int, int]]]:
    """The automaton of ``examples``: per state, each following character's count and target state.

    State 0 is the start.  ``END`` leads nowhere (-1).  No examples give one state without branches.
    """
    counts, targets = _prefix_tree(examples)
    reach = math.sqrt(0.5 * math.log(2 / alpha))

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(counts[a].values()), sum(counts[b].values())
            if not n or not m or (bound := reach * (n ** -0.5 + m ** -0.5)) >= 1:
                continue
            if any(abs(counts[a].get(c, 0) / n - counts[b].get(c, 0) / m) > bound for c in counts[a].keys() | counts[b].keys()):
                return False
            pairs += [(targets[a][c], targets[b][c]) for c in targets[a].keys() & targets[b].keys()]
        return True

    def merge(a: int, b: int) -> None:
        """Add the tree below ``b`` to what follows ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for char, n in counts[b].items():
                counts[a][char] = counts[a].get(char, 0) + n
            for char, below in targets[b].items():
                if char in targets[a]:
                    pairs.append((targets[a][char], below))
                else:
                    targets[a][char] = below

    settled, done, at = [0], {0}, 0
    while at < len(settled):
        state = settled[at]
        for char in sorted(targets[state], key=lambda c: (-counts[state][c], c)):
            below = targets[state][char]
            if below in done:
                continue
            twin = next((other for other in settled if alike(other, below)), None)
            if twin is None:
                settled.append(below)
                done.add(below)
            else:
                targets[state][char] = twin
                merge(twin, below)
        # Merging may have hung new branches on states that were finished before.
        at = next((i for i, s in enumerate(settled) if any(t not in done for t in targets[s].values())), len(settled))
    place = {state: i for i, state in enumerate(settled)}
    return [{char: (n, place[targets[s][char]] if char else -1) for char, n in counts[s].items()} for s in settled]


def likelihood(automaton: list[dict[str, tuple[int, int]]], text: str) -> float:
    """Mean natural logarithm of the chance per character (the end counts as one) that the automaton writes ``text``."""
    state, total = 0, 0.0
    for char in (*text, END):
        seen = automaton[state]
        n, target = seen.get(char, (0, state))
        total += math.log((n + 1 / ALPHABET) / (sum(k for k, _ in seen.values()) + 1))
        state = target
    return total / (len(text) + 1)
