"""A full-text index of word sequences: suffix order, wavelet ranks, sampled positions.

Works on integer codes.  ``FmIndex(codes)`` sorts all suffixes, keeps the word
before each suffix in a wavelet matrix and remembers every ``SAMPLE``-th text
position.  Phrases are found by backward search, many at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``codes`` in sorted order.

    Sorts by the first few words packed in one number, then doubles the compared
    length for those suffixes only that are still tied.
    """
    n, bits = len(codes), max(1, int(codes.max()).bit_length())
    width = max(1, min(3, 63 // bits))
    padded = np.concatenate([codes, np.zeros(width, np.int64)])
    key = padded[:n].copy()
    for i in range(1, width):
        key = (key << bits) | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, np.int64)
    tied, key = np.arange(n), key[order]
    while len(tied):
        first = np.r_[True, key[1:] != key[:-1]]
        heads = np.flatnonzero(first)
        rank[order[tied]] = np.repeat(tied[heads], np.diff(np.r_[heads, len(tied)])) + 1
        alone = first & np.r_[first[1:], True]
        tied = tied[~alone]
        start = order[tied]
        key = rank[start] * (n + 2) + rank[np.minimum(start + width, n)]
        by_key = np.argsort(key, kind="stable")
        order[tied], key = start[by_key], key[by_key]
        width *= 2
    return order


class FmIndex:
    """Index of ``codes``: positive integers; 0 is reserved for the end of the text."""

    def __init__(self, codes: np.ndarray):
        codes = np.r_[codes.astype(np.int64), 0]
        order = suffix_order(codes)
        before = codes[order - 1].astype(np.int32)
        self.levels = max(1, int(codes.max()).bit_length())
        self.smaller = np.r_[0, np.cumsum(np.bincount(codes, minlength=1 << self.levels))]
        self.ones, self.zeros = [], []
        for level in range(self.levels - 1, -1, -1):
            bit = ((before >> level) & 1).astype(bool)
            self.ones.append(np.r_[np.int32(0), np.cumsum(bit, dtype=np.int32)])
            self.zeros.append(len(before) - int(self.ones[-1][-1]))
            before = np.concatenate([before[~bit], before[bit]])
        heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        self.start = np.zeros(1 << self.levels, np.int64)
        self.start[before[heads]] = heads
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.sample_no = np.cumsum(sampled, dtype=np.int32)
        self.samples = order[sampled]

    def rank(self, code: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``code`` stands before row ``upto`` of the suffix order."""
        at = upto
        for i, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (code >> (self.levels - 1 - i)) & 1
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return at - self.start[code]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one row of the suffixes that begin with each phrase.

        ``phrases`` holds one phrase per row, right-aligned and padded with 0;
        a code of -1 stands for a word that the text lacks.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.where((phrases < 0).any(axis=1), 0, self.smaller[-1])
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((phrases[:, column] > 0) & (low < high))
            code = phrases[live, column]
            low[live] = self.smaller[code] + self.rank(code, low[live])
            high[live] = self.smaller[code] + self.rank(code, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at, code = rows[walking], np.zeros(len(walking), np.int64)
            for ones, zeros in zip(self.ones, self.zeros):
                upto = ones[at]
                bit = ones[at + 1] - upto
                code = (code << 1) | bit
                at = np.where(bit == 1, zeros + upto, at - upto)
            rows[walking] = self.smaller[code] + at - self.start[code]
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_no[rows] - 1] + steps
