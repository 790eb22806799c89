"""Merge two sorted lists in independent pieces of equal work."""

from __future__ import annotations

import numpy as np

PIECE = 1 << 14


def cut_path(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge of sorted ``a`` and ``b`` stands after each ``work`` elements: elements taken of each, from 0 to all.

    Each cut is a binary search along one diagonal of the merge grid, so no
    cut depends on another. Of equal elements, that of ``a`` comes first.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        mid = (low[open_] + high[open_]) // 2
        taken = a[mid] <= b[diagonal[open_] - 1 - mid]
        low[open_] = np.where(taken, mid + 1, low[open_])
        high[open_] = np.where(taken, high[open_], mid)
    return low, diagonal - low


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which elements of one piece of ``a`` its piece of ``b`` has too."""
    return b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a if len(b) else np.zeros(len(a), bool)


def common_groups(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group (from 0) of each element of two ascending lists, where every value that both hold ends a group.

    Pieces are merged one by one, in any order; a value whose two copies fell
    into neighbouring pieces is found at the border between them.
    """
    at_a, at_b = cut_path(a, b, work)
    ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for i, i2, j, j2 in zip(at_a, at_a[1:], at_b, at_b[1:]):
        ends_a[i:i2] = _shared(a[i:i2], b[j:j2])
        ends_b[j:j2] = _shared(b[j:j2], a[i:i2])
    border = (at_a > 0) & (at_b < len(b))
    i, j = at_a[border] - 1, at_b[border]
    split = a[i] == b[j]
    ends_a[i[split]] = ends_b[j[split]] = True
    return np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
