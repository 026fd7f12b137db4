"""Benchmark items inside documents, by SimHash of item-sized windows.

For each item, the windows of a document that have as many words as the item are
fingerprinted: 64 bits, each the sign of a sum over the window's word shingles.
An index over four 16-bit blocks of the items' fingerprints finds every item
within ``RADIUS`` bits of a window, since one block must then lie within a
quarter of that. The similarity of each pair found is computed exactly, on
shingles weighted by how often they occur. A window that holds no shingle of an
item of its size has similarity 0 and gets no fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.llm.words import Words, hashed_words

#: Fingerprints of windows at the similarity limit differ in 10 of 64 bits on average, in over 19 once in 2,000.
RADIUS = 19
_BLOCKS, _BLOCK_BITS = 4, 16
#: Items searched for in one pass over a text; more items take more passes.
ITEMS_PER_PASS = 1_000

_LEAKS = "array<struct<item_id:bigint,similarity:double,first_word:int,n_words:int>>"
_near = np.array(
    [0] + [sum(1 << b for b in bits) for n in range(1, RADIUS // _BLOCKS + 1) for bits in combinations(range(_BLOCK_BITS), n)]
)
_workers: dict[int, dict[int, _Items]] = {}


def fingerprints(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``shingles[start:start + length]`` for each start."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.zeros((len(shingles) + 1, 64), dtype=np.int32)
    np.cumsum(2 * bits - 1, axis=0, out=sums[1:])
    signs = sums[starts + length] - sums[starts] > 0
    return np.packbits(signs, axis=1).view(np.uint64).ravel()


class _Items:
    """The items of one size, in shingles, with an index from each block value to the items near it."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]]) -> None:
        self.ids = np.array([i for i, _, _ in items])
        self.words = [n for _, n, _ in items]
        self.length = len(items[0][2])
        self.prints = np.concatenate([fingerprints(s, np.array([0]), self.length) for _, _, s in items])
        self.weights = [np.unique(s, return_counts=True) for _, _, s in items]
        self.index = []
        for block in self.prints.view(np.uint16).reshape(-1, _BLOCKS).T:
            keys = (block[:, None] ^ _near[None, :]).ravel()
            order = np.argsort(keys, kind="stable")
            bounds = np.searchsorted(keys[order], np.arange((1 << _BLOCK_BITS) + 1))
            self.index.append((bounds, (order // len(_near)).astype(np.int32)))

    def search(self, shingles: np.ndarray, starts: np.ndarray, held: int, percent: int) -> Iterator[tuple[int, int, float]]:
        """Items, starts and similarities of the windows of ``held`` shingles that reach ``percent``."""
        prints = fingerprints(shingles, starts, held)
        blocks = prints.view(np.uint16).reshape(-1, _BLOCKS)
        pairs = []
        for (bounds, items), block in zip(self.index, blocks.T.astype(np.int64), strict=True):
            counts = bounds[block + 1] - bounds[block]
            window = np.repeat(np.arange(len(starts)), counts)
            place = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[block][window]
            pairs.append(window * len(self.ids) + items[place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        for w, i in zip(window[close].tolist(), item[close].tolist(), strict=True):
            keys, counts = self.weights[i]
            own, times = np.unique(shingles[starts[w] : starts[w] + held], return_counts=True)
            _, a, b = np.intersect1d(own, keys, assume_unique=True, return_indices=True)
            shared = int(np.minimum(times[a], counts[b]).sum())
            if 100 * shared >= percent * (held + self.length - shared):
                yield i, int(starts[w]), shared / (held + self.length - shared)


def _text_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in order of text and place, and the bounds of each text."""
    hashes, owner = words.shingles(length)
    order = np.argsort(owner, kind="stable")
    return hashes[order], np.searchsorted(owner[order], np.arange(len(words.bounds)))


def _prepared(items: list[tuple[int, str]], shingle_words: int) -> dict[int, _Items]:
    by_size: dict[int, list] = {}
    ids = [i for i, _ in items]
    for words in hashed_words(pa.array([t for _, t in items], pa.string()), fold_case=True):
        shingles, bounds = _text_shingles(words, shingle_words)
        for n, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if b > a:
                count = int(words.bounds[n + 1] - words.bounds[n])
                by_size.setdefault(int(b - a), []).append((ids[words.first + n], count, shingles[a:b]))
    return {size: _Items(same) for size, same in by_size.items()}


def _found(shingles: np.ndarray, hits: np.ndarray, sizes: dict[int, _Items], wanted: dict, percent: int) -> list[dict]:
    """The best window of each item in one text; ``hits`` are the places of the items' shingles."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for size in sorted({s for h in hits.tolist() for s in wanted[int(shingles[h])]}):
        own = np.array([h for h in hits.tolist() if size in wanted[int(shingles[h])]])
        held = min(size, len(shingles))  # a text shorter than the item is one window
        near = (own[:, None] - np.arange(held)[None, :]).ravel()
        starts = np.unique(near[(near >= 0) & (near <= len(shingles) - held)])
        low = int(starts[0])
        part = shingles[low : int(starts[-1]) + held]
        for item, start, similarity in sizes[size].search(part, starts - low, held, percent):
            if similarity > best.get((size, item), (0.0, 0))[0]:
                best[size, item] = (similarity, start + low)
    return [
        {"item_id": int(sizes[s].ids[i]), "similarity": x, "first_word": at, "n_words": sizes[s].words[i]}
        for (s, i), (x, at) in sorted(best.items())
    ]


def _leaks_of(items: list[tuple[int, str]], text: Column, shingle_words: int, percent: int) -> Column:
    key = hash((tuple(items), shingle_words))

    @F.arrow_udf(_LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        if key not in _workers:
            _workers[key] = _prepared(items, shingle_words)
        sizes, rows = _workers[key], [[] for _ in range(len(texts))]
        wanted: dict[int, set[int]] = {}
        for size, same in sizes.items():
            for keys, _ in same.weights:
                for shingle in keys.tolist():
                    wanted.setdefault(shingle, set()).add(size)
        known = np.array(sorted(wanted), dtype=np.uint64)
        for words in hashed_words(texts, fold_case=True) if len(known) else ():
            shingles, bounds = _text_shingles(words, shingle_words)
            place = np.searchsorted(known, shingles).clip(max=len(known) - 1)
            hits = np.flatnonzero(known[place] == shingles)
            owner = np.searchsorted(bounds, hits, side="right") - 1
            for n in np.unique(owner).tolist():
                own = hits[owner == n] - bounds[n]
                rows[words.first + n] = _found(shingles[bounds[n] : bounds[n + 1]], own, sizes, wanted, percent)
        kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return leaks(text)


def benchmark_leaks(text: Column, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> Column:
    """Column that lists the benchmark items found in a text, each with its most similar window.

    ``items`` has ``item_id`` and ``text``. A window of a text and an item are
    compared by their word shingles (A to Z as lower case): shared occurrences
    over all occurrences must reach ``percent`` %. Each entry has ``item_id``,
    ``similarity``, ``first_word`` (from 0) and ``n_words``.

    Null and empty texts hold no item, and null, empty or unnumbered items are
    found nowhere; both give an empty list. Items with equal texts are each
    reported. Items are read in portions, so the driver never holds more than
    one pass's.
    """
    columns, portion = [], []
    rows = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), "text")
    for row in rows.toLocalIterator():
        portion.append((row["item_id"], row["text"]))
        if len(portion) == ITEMS_PER_PASS:
            columns.append(_leaks_of(portion, text, shingle_words, percent))
            portion = []
    if portion or not columns:
        columns.append(_leaks_of(portion, text, shingle_words, percent))
    return reduce(lambda a, b: F.concat(a, b), columns)
