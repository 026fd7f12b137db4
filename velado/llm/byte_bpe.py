"""Byte-level BPE over a corpus: every merge is replayed on all words at once.

Texts are split into words as byte-level vocabularies want it. The distinct
words of a large portion of text are laid end to end as byte tokens, with an
inverted index from the rank of each pair of neighbours to the places where it
stands. Merges then apply in rank order, each to all its places in one step, and
only the pairs next to a merged place are looked up anew. At last every word of
every text takes the ids found for it.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from velado.llm.words import byte_run_hashes, text_buffers

#: Bytes of text searched for words at a time, and bytes whose words are merged together.
SPLIT_BYTES, MERGE_BYTES = 1 << 19, 6 << 20

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_NONE = np.int64(1 << 40)
_workers: dict[int, Encoder] = {}


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


def _character_classes() -> np.ndarray:
    """Class of every code point."""
    surrogates = range(0xD800, 0xE000)
    text = "".join("!" if i in surrogates else chr(i) for i in range(0x110000))
    classes = np.full(len(text), _OTHER, dtype=np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, text):
            classes[found.start() : found.end()] = kind
    return classes


def word_starts(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Places in UTF-8 texts, laid end to end, where a word starts.

    Words are what this pattern finds, one after the other:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    So a word is a run of letters, of numbers or of other characters, with one
    space before it if there is one; white space before that is a word, too.
    """
    kind = classes[:128][data & 127]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
        first, a, b, c = (padded[lead + n] & 63 for n in range(4))
        two, three = data[lead] < 0xE0, data[lead] < 0xF0
        point = np.where(two, (first & 31) << 6 | a, np.where(three, (first & 15) << 12 | a << 6 | b, (first & 7) << 18 | a << 12 | b << 6 | c))
        kind[lead] = kind[lead + 1] = classes[point]
        kind[lead[~two] + 2] = classes[point[~two]]
        kind[lead[~three] + 3] = classes[point[~three]]
    starts = np.ones(len(data) + 1, dtype=bool)
    starts[1:-1] = kind[1:] != kind[:-1]
    text_start = np.zeros(len(data) + 1, dtype=bool)
    text_start[bounds] = True
    starts |= text_start

    after_space = np.flatnonzero(starts[1:-1] & ~text_start[1:-1] & (kind[:-1] == _SPACE) & (kind[1:] != _SPACE)) + 1
    last = after_space - 1
    for _ in range(3):
        last = np.where(data[last] & 0xC0 == 0x80, last - 1, last)
    starts[last] = True
    starts[after_space[data[after_space - 1] == 32]] = False

    quote = np.flatnonzero((data == 39) & starts[:-1])
    if len(quote):
        end = bounds[np.searchsorted(bounds, quote, side="right")]
        padded = np.append(data, np.zeros(2, np.uint8))
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & (quote + 1 < end)
        pairs = one.astype(np.int64) << 8 | two
        long = np.isin(pairs, [r[0] << 8 | r[1] for r in (b"re", b"ve", b"ll")]) & (quote + 2 < end)
        starts[quote[short | long] + 1] = False
        starts[quote[short] + 2] = True
        starts[quote[long] + 3] = True
    return np.flatnonzero(starts[:-1])


def _gather(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``first`` to ``first + length`` for each pair, one pair after the other."""
    skipped = np.cumsum(lengths) - lengths
    return np.repeat(firsts - skipped, lengths) + np.arange(int(lengths.sum()))


class Encoder:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, lines: bytes) -> None:
        ranks = read_ranks(lines)
        self.classes = _character_classes()
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.stride = len(self.tokens) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            ranks[token[:cut]] * self.stride + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), 2**62], dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs[:-1].tolist()] + [_NONE], dtype=np.int64)
        # A word that is a token is never split, even where merges alone would not lead to the token.
        whole = list(ranks)
        lengths = np.array([len(t) for t in whole])
        data = np.frombuffer(b"".join(whole), dtype=np.uint8)
        _, counts = self.replay(data, lengths)
        ends = np.cumsum(lengths)
        unmerged = np.flatnonzero(counts > 1)
        hashes = byte_run_hashes(data, ends[unmerged] - lengths[unmerged], ends[unmerged])
        self.whole = dict(zip(hashes.tolist(), (ranks[whole[i]] for i in unmerged), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or ``_NONE``."""
        wanted = left * self.stride + right
        place = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[place] == wanted, self.merged[place], _NONE)

    def replay(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words laid end to end, and how many each word has; no word is empty."""
        ends, size = np.cumsum(lengths), len(data)
        token = np.append(self.bytes[data], self.stride - 1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = before[ends - lengths] = size  # the last place stands for the edge of a word
        rank = np.append(self._rank(token[:-1], token[after[:-1]]), _NONE)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(places: np.ndarray) -> None:
            ranks = rank[places]
            places, ranks = places[ranks < _NONE], ranks[ranks < _NONE]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                value = int(ranks[a])
                if value not in index:
                    index[value] = []
                    heapq.heappush(waiting, value)
                index[value].append(places[a:b])

        alive = np.ones(size, dtype=bool)
        note(np.arange(size))
        while waiting:
            merge = heapq.heappop(waiting)
            found = index.pop(merge)
            places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            places = places[rank[places] == merge]
            if not len(places):
                continue
            chained = np.append(False, after[places[:-1]] == places[1:])
            if chained.any():  # of overlapping pairs every other one merges, from the left
                number = np.arange(len(places))
                places = places[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
            gone = after[places]
            following = after[gone]
            token[places], rank[gone], alive[gone] = merge, _NONE, False
            after[places] = following
            before[following] = places
            previous = before[places]
            rank[places] = self._rank(token[places], token[following])
            rank[previous] = self._rank(token[previous], token[places])
            rank[size] = _NONE
            note(places)
            note(previous[np.append(True, previous[1:] != places[:-1])])
        return token[:-1][alive].astype("<u4"), np.add.reduceat(alive.astype(np.int64), ends - lengths)

    def _encode_part(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts laid end to end, and how many each text has."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(bounds) - 1, dtype=np.int64)
        starts, hashes, first = [], [], 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SPLIT_BYTES, side="right")) - 1)
            last = min(last, len(bounds) - 1)
            part = data[bounds[first] : bounds[last]]
            if len(part):
                own = word_starts(part, bounds[first : last + 1] - bounds[first], self.classes)
                hashes.append(byte_run_hashes(part, own, np.append(own[1:], len(part))))
                starts.append(own + bounds[first])
            first = last
        starts = np.concatenate(starts)
        lengths = np.diff(np.append(starts, len(data)))
        words, sample, word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        ids, counts = self.replay(data[_gather(starts[sample], lengths[sample])], lengths[sample])
        firsts = np.cumsum(counts) - counts
        for place in np.flatnonzero(np.isin(words, np.fromiter(self.whole, np.uint64, len(self.whole)))).tolist():
            ids[firsts[place]], counts[place] = self.whole[int(words[place])], 1
        taken = counts[word]
        totals = np.append(0, np.cumsum(taken))[np.searchsorted(starts, bounds)]
        return ids[_gather(firsts[word], taken)], np.diff(totals)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        data, bounds = text_buffers(texts)
        ids, counts, first = [np.zeros(0, "<u4")], [np.zeros(1, dtype=np.int64)], 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + MERGE_BYTES, side="right")) - 1)
            last = min(last, len(texts))
            part = self._encode_part(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            ids.append(part[0])
            counts.append(part[1])
            first = last
        offsets = 4 * np.cumsum(np.concatenate(counts))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(ids))]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(pa.binary())

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def vocabulary(spark: SparkSession, ranks_path: str) -> Broadcast:
    """Send a vocabulary file (about a megabyte) to the executors."""
    with open(ranks_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoder(shared: Broadcast) -> Encoder:
    key = hash(shared.value)
    if key not in _workers:
        _workers[key] = Encoder(shared.value)
    return _workers[key]


def encode(text: Column, shared: Broadcast) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit integers.

    No special tokens are recognized or added. A null or empty text gives no
    ids (an empty value).
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoder(shared).encode(texts)

    return encoded.asNondeterministic()(text)  # else Spark may encode again for each use of the column


def decode(ids: Column, shared: Broadcast) -> Column:
    """Bytes that the ids made by ``encode`` stand for; null for null."""

    @F.arrow_udf("binary")
    def decoded(values: pa.Array) -> pa.Array:
        coder = _encoder(shared)
        return pa.array([None if v is None else coder.decode(v) for v in values.to_pylist()], pa.binary())

    return decoded(ids)
