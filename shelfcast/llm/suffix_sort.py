"""Merge sort of suffixes that compares them by hashes.

Prefix polynomial hashes tell in constant time whether two ranges are equal, so
a binary search finds how far two suffixes agree and the next byte decides: a
comparison takes logarithmic time.  All merges of one width run at once.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.text_arrays import PrefixHash, byte_hash


def common(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """In how many bytes, up to ``size``, the texts at ``a`` and ``b`` agree."""
    length = np.zeros(len(a), np.int64)
    step = 1 << (size.bit_length() - 1)
    while step:
        fits = length + step <= size
        reach = np.where(fits, step, 0)
        x, y = a + length, b + length
        length += np.where(hashes.raw(x, x + reach) == hashes.raw(y, y + reach), reach, 0)
        step >>= 1
    return length


def sort_suffixes(data: np.ndarray, hashes: PrefixHash, at: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """Order of the suffixes at ``at`` by their first ``size`` bytes within each
    ``group`` (ascending numbers).  Equal ones keep their order."""
    order = np.arange(len(at))
    bounds = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(at) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(bounds, len(at)))
    first, length = np.repeat(bounds, lengths), np.repeat(lengths, lengths)
    width = 1
    while len(lengths) and width < lengths.max():
        slot = np.flatnonzero(length > width)
        base, end = first[slot], first[slot] + length[slot]
        run = (slot - base) // width
        other = np.minimum(base + (run ^ 1) * width, end)
        lo, hi = other.copy(), np.minimum(other + width, end)
        # How many of the neighbouring run come before each suffix.
        while len(open_ := np.flatnonzero(lo < hi)):
            middle = (lo[open_] + hi[open_]) // 2
            own, their = at[order[slot[open_]]], at[order[middle]]
            same = common(hashes, own, their, size)
            inside = np.minimum(same, size - 1)
            before = np.where(same == size, run[open_] % 2 == 1, data[their + inside] < data[own + inside])
            lo[open_] = np.where(before, middle + 1, lo[open_])
            hi[open_] = np.where(before, hi[open_], middle)
        moved = order.copy()
        moved[base + run // 2 * 2 * width + (slot - base) % width + lo - other] = order[slot]
        order = moved
        width *= 2
    return order


def equal_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and which of them have the same first
    ``size`` bytes as the one before; each hit is verified on the bytes."""
    hashes = byte_hash(data)
    order = sort_suffixes(data, hashes, at, group, size)
    same = np.zeros(len(at), bool)
    if len(at) > 1:
        a, b = at[order[:-1]], at[order[1:]]
        hit = np.flatnonzero((group[order[:-1]] == group[order[1:]]) & (hashes.raw(a, a + size) == hashes.raw(b, b + size)))
        for lo in range(0, len(hit), 1 << 15):
            part = hit[lo:lo + (1 << 15)]
            span = np.arange(size)
            same[part + 1] = (data[a[part, None] + span] == data[b[part, None] + span]).all(1)
    return order, same
