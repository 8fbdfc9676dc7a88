"""Whole Arrow batches of text as flat numpy arrays.

The texts of a batch lie one after another in one byte array; words are byte
ranges in it, and a prefix polynomial hash gives the hash of any byte range in
constant time.  Everything here runs inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

#: White space that separates words: space, tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the input is left alone)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    base = int(_BASE)
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


class PrefixHash:
    """Hash of any range of a sequence of 64-bit values in constant time."""

    def __init__(self, values: np.ndarray):
        size = max(1 << 16, 1 << int(len(values) + 1).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self._sums[1:])

    def raw(self, start, end) -> np.ndarray:
        """Equal for equal ranges; compare only ranges of one length."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def of(self, start, end) -> np.ndarray:
        length = np.asarray(end - start).astype(np.uint64)
        return mix(self.raw(start, end) + length * np.uint64(0xA24BAED4963EE407))


def byte_hash(data: np.ndarray) -> PrefixHash:
    return PrefixHash(_BYTE_VALUE[data])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each segment that ``offsets`` bounds."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class Texts:
    """Some consecutive texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """With A to Z in lower case; other letters stay."""
        return Texts(_LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words of ``Texts`` as byte ranges; those of text i are
    ``offsets[i]:offsets[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def text(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def texts_of(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """``(first row, end row, texts)`` for runs of rows of about ``max_bytes``
    (one longer text is a run of its own).  A null counts as empty text."""
    if len(column) == 0:
        return
    data, offsets = _flat(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        hi = min(hi, len(column))
        yield lo, hi, Texts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def split_where(texts: Texts, gap: np.ndarray) -> Words:
    """Maximal ranges without gap bytes; none spans two texts."""
    n = len(texts.data)
    before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
    before[1:] = gap
    before[texts.offsets] = True
    after[:n] = gap
    after[texts.offsets] = True
    start = np.flatnonzero(before[:n] & ~gap)
    end = np.flatnonzero(after[1:] & ~gap) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def words_of(texts: Texts) -> Words:
    return split_where(texts, _SPACE[texts.data])


def space_of(texts: Texts) -> np.ndarray:
    return _SPACE[texts.data]


def windows_of(offsets: np.ndarray, size: int) -> np.ndarray:
    """Starts of all runs of ``size`` items that lie within one segment."""
    count = int(offsets[-1])
    ok = np.zeros(count + 1, bool)
    lengths = np.diff(offsets)
    full = lengths >= size
    edge = np.zeros(count + 2, np.int64)
    np.add.at(edge, offsets[:-1][full], 1)
    np.add.at(edge, offsets[1:][full] - size + 1, -1)
    ok = np.cumsum(edge[:count]) > 0
    return np.flatnonzero(ok)


def covered(count: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``count`` items lie in any of the ranges."""
    edge = np.bincount(start, minlength=count + 1) - np.bincount(end, minlength=count + 1)
    return np.cumsum(edge[:count]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    if len(keys) < 2:
        return np.zeros(len(keys), bool)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out
