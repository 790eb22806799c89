"""Range asymmetric numeral coding of integer sequences with one shared, static frequency table.

A sequence is dealt to lanes, symbol by symbol, and all lanes advance together
as NumPy vectors. Each lane keeps a 64-bit state and moves 32-bit words to or
from one common stream. Lane states are noted every ``CHECKPOINT_STEPS`` steps,
so that parts of a block can be decoded on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
FLOOR = np.uint64(1 << 31)
WORD = np.uint64(32)
CHECKPOINT_STEPS = 512
SYMBOLS_PER_LANE = 512
MOST_LANES = 2048


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies adding up to 2^SCALE_BITS, at least 1 for each symbol that occurs."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.uint32)
    out = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * (size - np.count_nonzero(counts)) // total), 0).astype(np.int64)
    out[np.argmax(out)] += size - out.sum()
    if out.min() < 0 or (out[counts > 0] < 1).any():
        raise ValueError(f"more symbols than the table of 2^{SCALE_BITS} slots can tell apart")
    return out.astype(np.uint32)


@dataclass
class Table:
    """Frequencies with their running starts, and the symbol of every slot."""

    freq: np.ndarray

    def __post_init__(self) -> None:
        self.f = self.freq.astype(np.uint64)
        self.start = np.cumsum(self.f) - self.f
        self.symbol = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq)


@dataclass
class Coded:
    """A coded block: words in reading order, and for each checkpoint the lane states and the words read before it."""

    n: int
    lanes: int
    words: np.ndarray
    states: np.ndarray
    offsets: np.ndarray


def encode(symbols: np.ndarray, table: Table) -> Coded:
    n = len(symbols)
    lanes = int(min(MOST_LANES, max(1, n // SYMBOLS_PER_LANE)))
    steps = -(-n // lanes)
    state = np.full(lanes, FLOOR, np.uint64)
    words, states, counts = [], [], np.zeros(steps + 1, np.int64)
    freq, start = table.f[symbols], table.start[symbols]
    limit, scale = np.uint64(63 - SCALE_BITS), np.uint64(SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        f, c = freq[step * lanes : (step + 1) * lanes], start[step * lanes : (step + 1) * lanes]
        x = state[: len(f)]
        full = (x >> limit) >= f
        words.append(x[full].astype(np.uint32))  # the low 32 bits
        counts[step + 1] = len(words[-1])
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[: len(f)] = (q << scale) + (x - q * f) + c
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    offsets = np.cumsum(counts)[:-1][::CHECKPOINT_STEPS] if n else np.zeros(0, np.int64)
    return Coded(n, lanes, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32), np.array(states[::-1], np.uint64).reshape(-1, lanes), offsets)


def decode_part(coded: Coded, part: int, table: Table) -> np.ndarray:
    """The symbols from checkpoint ``part`` up to the next one, read without any other part."""
    first = part * CHECKPOINT_STEPS
    last = min(first + CHECKPOINT_STEPS, -(-coded.n // coded.lanes))
    state, at = coded.states[part].copy(), int(coded.offsets[part])
    mask, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    out = np.empty(min(last * coded.lanes, coded.n) - first * coded.lanes, np.uint32)
    for lo in range(0, len(out), coded.lanes):
        x = state[: min(coded.lanes, len(out) - lo)]
        slot = x & mask
        symbol = table.symbol[slot]
        x = table.f[symbol] * (x >> scale) + slot - table.start[symbol]
        short = np.flatnonzero(x < FLOOR)
        x[short] = (x[short] << WORD) | coded.words[at : at + len(short)].astype(np.uint64)
        at += len(short)
        state[: len(x)] = x
        out[lo : lo + len(x)] = symbol
    return out


def decode(coded: Coded, table: Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *(decode_part(coded, p, table) for p in range(len(coded.states)))])
