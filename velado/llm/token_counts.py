"""Token counts of whole texts from a two-tier table of word lengths, without a shuffle.

A tokenizer that drops white space never joins what stands on both sides of it.
So a text has as many tokens as its words (runs between ASCII white space) have
together. The lengths, in tokens, of frequent words are sent to every task as
one compact hash table; each Python worker encodes a word that is not in it once
and remembers the length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents searched for frequent words, and how many words the table holds. Both change the speed only.
SAMPLE_DOCUMENTS, FREQUENT_WORDS = 2_000, 50_000
#: Words that a worker remembers besides the table; it then starts anew.
WORKER_WORDS = 1_000_000

_workers: dict[int, _Lengths] = {}


class _Lengths(dict):
    """Tokens of each word seen by this worker; frequent words are asked from the shared table."""

    def __init__(self, definition: str, frequent: dict[bytes, int]) -> None:
        self.tokenizer = _tokenizer(definition)
        self.frequent = frequent

    def learn(self, words: set[bytes]) -> None:
        new = words - self.keys()
        if len(self) + len(new) > WORKER_WORDS:
            self.clear()
            new = words
        self.update({w: n for w in new if (n := self.frequent.get(w)) is not None})
        missing = list(new - self.keys())
        self.update(zip(missing, _encoded_lengths(self.tokenizer, missing), strict=True))


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded_lengths(tokenizer, words: list[bytes]) -> list[int]:
    """Tokens of each word. Words are encoded many at a time, as one text; offsets tell whose a token is."""
    lengths: list[int] = []
    for first in range(0, len(words), 10_000):
        part = [w.decode() for w in words[first : first + 10_000]]
        starts = np.cumsum([0] + [len(w) + 1 for w in part[:-1]])
        offsets = tokenizer.encode(" ".join(part), add_special_tokens=False).offsets
        owner = np.searchsorted(starts, [begin for begin, _ in offsets], side="right") - 1
        lengths += np.bincount(owner.astype(np.int64), minlength=len(part)).tolist()
    return lengths


def _frequent_words(texts: DataFrame) -> list[bytes]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update((text.as_py() or "").encode().split())
        words = found.most_common(FREQUENT_WORDS)
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in words], pa.binary())})

    rows = texts.limit(SAMPLE_DOCUMENTS).coalesce(1).mapInArrow(count, "word binary").collect()
    return [bytes(r["word"]) for r in rows]


def token_count(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> Column:
    """Column with the number of tokens of each whole text of ``docs``.

    ``tokenizer_path`` names a definition of the tokenizers library whose
    tokenizer drops white space. The count is that of the library without added
    special tokens, truncation or padding; special strings inside a text count
    as the library's default has it. A null or empty text has 0 tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    words = _frequent_words(docs.select(F.col(f"`{text_column}`").alias("text")))
    frequent = dict(zip(words, _encoded_lengths(_tokenizer(definition), words), strict=True))
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent))
    key = hash(definition)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if key not in _workers:
            _workers[key] = _Lengths(*shared.value)
        lengths, counts = _workers[key], []
        for first in range(0, len(texts), 500):
            split = [(t or "").encode().split() for t in texts.slice(first, 500).to_pylist()]
            lengths.learn(set().union(*split))
            counts += [sum(map(lengths.__getitem__, words)) for words in split]
        return pa.array(counts, pa.int64())

    return count(F.col(f"`{text_column}`"))
