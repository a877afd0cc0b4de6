"""Vectorised 64-bit hashes of byte ranges, words and word shingles in Arrow text columns.

A column's texts lie one after another in a single byte buffer. One cumulative
sum over that buffer gives the hash of any range by a subtraction, so hashing
every word or every window of a corpus costs a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
CHUNK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that white space separates.
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes of words made of digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = np.arange(256) >= 128
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RangeHasher:
    """Hashes ranges of a byte array; equal ranges get equal hashes wherever they lie."""

    _forward = _powers(_BASE, CHUNK_BYTES + 1)
    _back = _powers(_INVERSE, CHUNK_BYTES + 1)

    def __init__(self, data: np.ndarray):
        n = len(data)
        long = n > CHUNK_BYTES
        forward = _powers(_BASE, n + 1) if long else self._forward
        self.back = _powers(_INVERSE, n + 1) if long else self._back
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTERS[data] * forward[:n], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position that has as many."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.back[:n] + np.uint64(size))


@dataclass
class Texts:
    """A run of texts: the rows they come from, their bytes on end, and each text's first byte (one more at the end)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts(column: pa.Array) -> Iterator[Texts]:
    """The column's texts in runs of bounded size; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield Texts(slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a run of texts: byte ranges, hashes, and the index of each text's first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words(run: Texts, letters: np.ndarray) -> Words:
    """Lower-cased (A to Z) words: the longest stretches of bytes for which ``letters`` holds."""
    data = LOWER[run.data]
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[run.offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, RangeHasher(data).ranges(start, end), np.searchsorted(start, run.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each text's first one (one more at the end).

    A text with fewer words has one shingle, all of its words; one without words has none.
    """
    h, offsets = found.hashes, found.offsets
    counts = np.diff(offsets)
    rolled = np.zeros(len(h), np.uint64)
    for k in range(min(size, len(h))):
        rolled[: len(h) - k] = mix(rolled[: len(h) - k] + h[k:])
    firsts = np.repeat(offsets[:-1], counts)
    keep = np.arange(len(h)) - firsts <= np.repeat(counts, counts) - size
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, np.uint64)
        for word in h[offsets[text] : offsets[text + 1]]:
            value = mix(value + word)
        rolled[offsets[text]] = mix(value ^ np.uint64(counts[text]))[0]
        keep[offsets[text]] = True
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return rolled[keep], np.concatenate(([0], np.cumsum(per_text)))
