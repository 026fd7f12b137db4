"""Removal of passages that repeat inside a corpus, by level-wise doubling.

A passage of ``window`` words can only repeat where a shorter part of it does.
So the corpus is first searched for repeated runs of a short length; where one
repeats, runs of twice that length are searched, and so on up to ``window``
words or until nothing repeats. From every window each level looks at one run
only, the one with the smallest hash. Equal windows choose equal runs, so no
repeat is missed, and neighbouring windows mostly share their choice, so a level
shuffles a fraction of the corpus.

Which runs repeat reaches the next level as a filter of fixed size. A false hit
there costs a row more and changes no result; the last level compares whole
windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.window import Window

from velado.llm.filters import key_filter, may_hold
from velado.llm.staging import staged
from velado.llm.words import Words, hashed_words, run_hashes

Levels = list[tuple[int, np.ndarray]]


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours the place of the first smallest hash."""
    place, span = np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        left, right = place[:-step], place[step:]
        place = np.where(hashes[right] < hashes[left], right, left)
        span += step
    return place


def _chosen(words: Words, window: int, length: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows at ``starts`` the place of the chosen run of ``length`` words; also the hash of every run."""
    places = np.arange(max(len(words.hashes) - length + 1, 0))
    hashes = run_hashes(words.hashes, places, places + length)
    return _smallest(hashes, window - length + 1)[starts], hashes


def _open_windows(words: Words, window: int, levels: Levels) -> np.ndarray:
    """Starts of the windows whose chosen run repeats at every earlier level."""
    _, starts = words.windows(window)
    for length, bits in levels:
        if len(starts):
            place, hashes = _chosen(words, window, length, starts)
            starts = starts[may_hold(bits, hashes[place])]
    return starts


def _run_batches(batches: Iterator[pa.RecordBatch], window: int, length: int, levels: Levels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text"), fold_case=False):
            starts = _open_windows(words, window, levels)
            if len(starts):
                place, hashes = _chosen(words, window, length, starts)
                runs, counts = np.unique(hashes[np.unique(place)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], names=["run", "n"])


def _window_batches(batches: Iterator[pa.RecordBatch], window: int, levels: Levels) -> Iterator[pa.RecordBatch]:
    """Windows of the last level. Those that repeat an earlier one of the batch come as ranges without a hash."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        parts = []
        for words in hashed_words(batch.column("text"), fold_case=False):
            starts = _open_windows(words, window, levels)
            owner = np.searchsorted(words.bounds, starts, side="right") - 1
            hashes = run_hashes(words.hashes, starts, starts + window)
            parts.append((hashes, ids[words.first + owner], starts - words.bounds[owner]))
        if not parts:
            continue
        hashes, docs, starts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((starts, docs, hashes))
        hashes, docs, starts = hashes[order], docs[order], starts[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = hashes[1:] != hashes[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (docs != docs[first]) | (starts != starts[first])
        place = np.flatnonzero(new)
        place = place[np.lexsort((starts[place], docs[place]))]  # in order of the texts columns compress well
        yield _ranges(docs[place], starts[place], starts[place] + window, hashes[place].view(np.int64))
        docs, starts = docs[later], starts[later]
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        edge = np.ones(len(docs) + 1, dtype=bool)
        edge[1:-1] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + window)
        begin, end = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
        yield _ranges(docs[begin], starts[begin], starts[end] + window, None)


def _ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    hashed = pa.nulls(len(docs), pa.int64()) if hashes is None else pa.array(hashes)
    columns = [pa.array(docs.astype(np.int64)), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32)), hashed]
    return pa.RecordBatch.from_arrays(columns, names=["id", "start", "stop", "hash"])


def repeated_ranges(texts: DataFrame, window: int, first_length: int) -> DataFrame:
    """Word ranges of ``texts`` (``id``, ``text``) that an earlier window repeats: ``id``, ``ranges``."""
    spark = texts.sparkSession
    texts = texts.where("id is not null and text is not null")
    carried, length = [], first_length
    while length < window:

        def runs(batches: Iterator[pa.RecordBatch], length: int = length, levels: tuple = tuple(carried)) -> Iterator:
            return _run_batches(batches, window, length, [(n, x.value) for n, x in levels])

        counted = texts.mapInArrow(runs, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
        bits = key_filter(counted.where("n > 1"), F.col("run"))
        if not bits.any():
            return spark.createDataFrame([], "id bigint, ranges array<struct<start:int,stop:int>>")
        carried.append((length, spark.sparkContext.broadcast(bits)))
        length *= 2

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _window_batches(batches, window, [(n, x.value) for n, x in carried])

    found = staged(texts.mapInArrow(windows, "id bigint, start int, stop int, hash bigint"), "windows")
    # A hash comes once from each Arrow batch, so even that of a very common passage has few rows.
    ordered = Window.partitionBy("hash").orderBy("id", "start")
    across = (
        found.where("hash is not null")
        .select("id", "start", "hash")
        .withColumn("first", F.first(F.struct("id", "start")).over(ordered))
        .where(F.struct("id", "start") != F.col("first"))
        .select("id", "start", (F.col("start") + window).alias("stop"))
    )
    return (
        across.unionByName(found.where("hash is null").select("id", "start", "stop"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    )


@F.pandas_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType()))
def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    rows = []
    for text, cuts in zip(texts, ranges, strict=True):
        words = (text or "").encode().split()
        if cuts is None or not len(cuts):
            rows.append((len(words), 0, b" ".join(words).decode()))
            continue
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        bounds = np.array([(c["start"], c["stop"]) for c in cuts]).clip(max=len(words))
        np.add.at(depth, bounds[:, 0], 1)
        np.add.at(depth, bounds[:, 1], -1)
        left = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
        rows.append((len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, first_length: int = 10
) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also start earlier.

    Earlier means in a document of smaller id, or before in the same document.
    Words are compared as they are; all windows are judged on the input, not on
    what is left. Returns for each row ``doc`` (struct of all its columns),
    ``n_words``, ``n_removed`` and ``kept`` (the words that stay, joined by one
    space).

    A null text has no words. A row with a null id loses no words and makes no
    other row lose any. Rows that repeat an id count as one document. Columns
    of any other name pass through in ``doc``; an empty table gives no rows.
    """
    text = F.col(f"`{text_column}`")
    rows = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.struct("*").alias("doc"), text.alias("text"))
    ranges = staged(repeated_ranges(rows.select("id", "text"), window, first_length), "ranges")
    hit = docs.sparkSession.sparkContext.broadcast(key_filter(ranges, F.col("id")))

    @F.arrow_udf("boolean")
    def has_ranges(ids: pa.Array) -> pa.Array:
        return pa.array(may_hold(hit.value, ids.fill_null(0).to_numpy(zero_copy_only=False)))

    # Only documents that may lose words are shuffled and sent to Python.
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    n_words = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "), F.lit(""))) + 1)
    whole = rows.where(~has_ranges("id")).withColumn("kept", kept)
    whole = whole.select("doc", n_words.cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"), "kept")
    # Without the mark Spark cuts again for each filter on the result.
    cut = _cut.asNondeterministic()(F.col("text"), F.col("ranges"))
    parts = rows.where(has_ranges("id")).join(ranges, "id", "left").withColumn("cut", cut)
    return whole.unionByName(parts.select("doc", "cut.n_words", "cut.n_removed", F.col("cut.text").alias("kept")))
