"""Dictionary-based detection of places, organizations and person names.

A caller's lexicon ``(term, entity[, lang])`` is matched against runs of one to
``max_words`` consecutive words of a text. Words are maximal runs of letters
(with their combining marks), digits, ``.`` and ``-``. A run matches a term when
both are equal after case folding and Unicode NFC normalization; the run's
offsets are code points in the original text. Language is ignored, so a term
listed in two languages gives one finding per entity.

Word spans come from a JVM regex. Case folding and NFC have no Spark built-in,
so folding the words and building their runs is one short pass per text in Arrow
batches. A text has several times its own size in runs, so they leave Python a
limited number at a time. The candidate runs are then joined to the lexicon on
their key: the lexicon is broadcast after its size has been checked, and a lexicon
over the limit is joined by a shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velado.operators.detect import Detector, match_spans

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}.\-]+"


def fold(text: str) -> str:
    """Case folding followed by NFC, the form in which terms are compared."""
    return unicodedata.normalize("NFC", text.casefold())


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else fold(v) for v in s.tolist()], dtype=object)


RUN_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
# Runs that a task holds at a time, whatever the number and length of its texts.
BATCH_RUNS = 50_000


def word_runs_of(text: str, starts: list[int], ends: list[int], max_words: int, first_words: int) -> Iterator[tuple[list, list, list]]:
    """Runs of 1 to ``max_words`` consecutive words of ``text`` that begin in its
    ``first_words`` first words, one length at a time: their folded texts (words
    and the gaps between them) and the code points where they start and end."""
    bounds = [at for word in zip(starts, ends) for at in word]
    pieces = [fold(text[a:b]) for a, b in pairwise(bounds)]
    folded = "".join(pieces)
    at = [0, *accumulate(map(len, pieces))]
    for more in range(min(max_words, len(starts))):
        keys = [folded[a:b] for a, b in zip(at[: 2 * first_words : 2], at[2 * more + 1 :: 2])]
        yield keys, starts[: len(keys)], ends[more : more + len(keys)]


def _run_batch(batch: pa.RecordBatch, rows: list[int], offsets: list[int], runs: tuple[list, list, list]) -> pa.RecordBatch:
    """The kept columns of ``rows`` of ``batch``, each row with its share of ``runs``."""
    fields = [pa.array(values, kind) for values, kind in zip(runs, (pa.string(), pa.int32(), pa.int32()))]
    found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["key", "start", "end"]))
    kept = [column.take(pa.array(rows, pa.int32())) for column in batch.columns[:-3]]
    return pa.RecordBatch.from_arrays([*kept, found], [*batch.schema.names[:-3], "_runs"])


def word_runs(batches: Iterator[pa.RecordBatch], max_words: int, batch_runs: int) -> Iterator[pa.RecordBatch]:
    """Replace the last three columns (text, starts and ends of its words) by an
    array of word runs. A text with many words gives several rows, each with the
    runs that begin in one part of it, so that a batch has about ``batch_runs``."""
    part = max(1, batch_runs // max_words)
    for batch in batches:
        texts, all_starts, all_ends = batch.columns[-3:]
        rows, offsets, runs = [], [0], ([], [], [])
        for row, text in enumerate(texts):
            text, starts, ends = text.as_py(), all_starts[row].values.to_pylist(), all_ends[row].values.to_pylist()
            for first in range(0, len(starts), part):
                words = slice(first, first + part + max_words - 1)
                for found in word_runs_of(text, starts[words], ends[words], max_words, part):
                    for values, more in zip(runs, found):
                        values += more
                rows.append(row)
                offsets.append(len(runs[0]))
                if offsets[-1] >= batch_runs:
                    yield _run_batch(batch, rows, offsets, runs)
                    rows, offsets, runs = [], [0], ([], [], [])
        yield _run_batch(batch, rows, offsets, runs)


def prepare_lexicon(lexicon: DataFrame, term_col: str = "term", entity_col: str = "entity") -> DataFrame:
    """Distinct ``(key, entity)`` pairs of a lexicon, ``key`` being the folded term."""
    return (
        lexicon.where(F.col(term_col).isNotNull() & F.col(entity_col).isNotNull())
        .select(fold_text(F.col(term_col)).alias("key"), F.col(entity_col).alias("entity"))
        .where(F.length("key") > 0)
        .distinct()
    )


def find_terms(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    keep: list[str],
    max_words: int = 4,
    term_col: str = "term",
    entity_col: str = "entity",
) -> DataFrame:
    """One row per lexicon finding: ``keep`` columns, ``term`` (the folded term),
    ``entity``, ``start`` and ``end``."""
    lex = prepare_lexicon(lexicon, term_col, entity_col)
    text = F.col(text_col)
    spans = df.where(text.isNotNull()).select(
        *keep, text.alias("_text"), match_spans(text, Detector("WORD", WORD_PATTERN, 1.0)).alias("_words")
    )
    words = spans.select(*keep, "_text", F.col("_words.start").alias("_starts"), F.col("_words.end").alias("_ends"))
    runs = words.mapInArrow(
        lambda batches: word_runs(batches, max_words, BATCH_RUNS),
        T.StructType([*words.schema.fields[:-3], T.StructField("_runs", RUN_TYPE)]),
    )
    cand = runs.select(*keep, F.inline("_runs"))
    return cand.join(lex, "key").select(*keep, F.col("key").alias("term"), "entity", "start", "end")
