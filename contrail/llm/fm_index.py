"""A full-text index over integer sequences: ranks in a wavelet matrix, backward search, sampled suffix positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; zeros end a run and differ from one another.

    Suffixes are sorted by their first symbol, then by 2, 4, 8 ... symbols from
    the ranks of the round before, until no two are equal.
    """
    n = len(sequence)
    ends = np.flatnonzero(sequence == 0)
    first = sequence.astype(np.int64) + len(ends)
    first[ends] = np.arange(len(ends))
    rank, reach = np.unique(first, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        placed = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], placed[1:] != placed[:-1]]))
        if rank[order[-1]] == n - 1:
            return order
        reach *= 2


class FMIndex:
    """Index of runs of symbols 1..``most``, each ended by a 0."""

    def __init__(self, sequence: np.ndarray, most: int) -> None:
        n = len(sequence)
        order = suffix_order(sequence)
        last = sequence[order - 1]  # the symbol before each suffix; the first suffix follows the last 0
        self.n = n
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=most + 1))])
        self.levels, row = [], last.astype(np.int64)
        for bit in range(int(most).bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1
            self.levels.append((bit, n - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.block = np.zeros(most + 1, np.int64)
        starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        self.block[row[starts]] = starts
        ends = np.concatenate([[-1], np.flatnonzero(sequence == 0)])
        run_start = ends[np.searchsorted(ends, np.arange(n)) - 1] + 1
        sampled = ((order - run_start[order]) % SAMPLE_EVERY == 0) | (sequence[order] == 0)
        self.sampled, self.samples = sampled, order[sampled]
        self.sample_of = np.cumsum(sampled) - 1

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``ends`` entries of the last column."""
        at = ends
        for bit, zeros, ones in self.levels:
            up = ones[at]
            at = np.where((symbols >> bit) & 1, zeros + up, at - up)
        return at - self.block[symbols]

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that begin one symbol earlier."""
        at, symbols = rows, np.zeros(len(rows), np.int64)
        for bit, zeros, ones in self.levels:
            up = ones[at]
            one = ones[at + 1] - up
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, zeros + up, at - up)
        return self.before[symbols] + at - self.block[symbols]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows lo..hi of the suffixes that begin with each phrase; right-aligned rows, phrases without any are left out."""
        live = np.arange(len(phrases))
        lo, hi = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for back in range(1, phrases.shape[1] + 1):
            now = np.flatnonzero(lengths[live] >= back)
            symbols = phrases[live[now], -back]
            lo[now] = self.before[symbols] + self.rank(symbols, lo[now])
            hi[now] = self.before[symbols] + self.rank(symbols, hi[now])
            found = hi > lo
            live, lo, hi = live[found], lo[found], hi[found]
        return live, lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Start positions of suffixes: walk back to a sampled one and add the steps."""
        out, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            there = self.sampled[rows]
            out[left[there]] = self.samples[self.sample_of[rows[there]]] + steps
            left, rows = left[~there], self.step_back(rows[~there])
            steps += 1
        return out
