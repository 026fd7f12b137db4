"""64-bit hashes of words and of runs of words, computed for many texts at once.

A word is a maximal run of bytes other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). The texts of an Arrow
column already lie one behind the other in one buffer, so words are found and
hashed with a few NumPy operations per buffer instead of a Python loop per
text. A run's hash is a polynomial over its items modulo 2**64, taken from
prefix sums, so hashing every window of a text costs the same for any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is hashed alone.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


def _powers_of(base: int, count: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:count]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), out=sums[1:])
    shift = _powers_of(pow(base, -1, 1 << 64), len(values) + 1)
    lengths = (ends - starts).astype(np.uint64) * np.uint64(_BYTE_BASE)
    return mix((sums[ends] - sums[starts]) * shift[starts] + lengths)


def byte_run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``data[start:end]`` for each pair of bounds."""
    return run_hashes(_BYTE_CODE[data], starts, ends, _BYTE_BASE)


class Words(NamedTuple):
    """The words of consecutive texts: texts ``first`` to ``first + len(bounds) - 1`` of a batch."""

    first: int
    hashes: np.ndarray  # of every word, text after text
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]

    @property
    def owner(self) -> np.ndarray:
        """For each word the index of its text, from 0."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of each run of ``length`` words within one text."""
        starts = np.arange(max(len(self.hashes) - length + 1, 0))
        if len(starts):
            owner = self.owner
            starts = starts[owner[: len(starts)] == owner[length - 1 :]]
        return run_hashes(self.hashes, starts, starts + length), starts

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of each shingle; a text of fewer words is one shingle as a whole, without words none."""
        hashes, starts = self.windows(length)
        counts = np.diff(self.bounds)
        short = np.flatnonzero((counts > 0) & (counts < length))
        whole = run_hashes(self.hashes, self.bounds[short], self.bounds[short + 1])
        return np.concatenate([hashes, whole]), np.concatenate([self.owner[starts], short])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a string column, and the bounds of each; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def hashed_words(column: pa.Array, fold_case: bool) -> Iterator[Words]:
    """Words of a string column, a few megabytes of text at a time; ``fold_case`` lowers A to Z."""
    if not len(column):
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, len(column))
        bounds = offsets[first : last + 1] - offsets[first]
        text = data[offsets[first] : offsets[last]]
        text = _LOWER[text] if fold_case else text
        inside = np.zeros(len(text) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[text]
        begins, stops = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
        edges = bounds[1:-1]
        joined = edges[inside[edges] & inside[edges + 1]]  # a text starts right behind the last word of another
        begins[joined] = stops[joined] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        yield Words(first, byte_run_hashes(text, starts, ends), np.searchsorted(starts, bounds))
        first = last
