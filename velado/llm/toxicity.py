"""Toxicity from the nearest labelled examples by TF-IDF cosine, with evidence.

Terms are runs of five bytes of the lower-cased text that stand out in toxic
examples, so that inflected and compounded words count too. A run that a text
repeats is a further term, as harmless texts hold some runs once that toxic ones
hold many times. Every document is
reduced once to the terms it holds; document frequencies come from all
documents. The labelled examples form an inverted index in blocks of similar
examples with the highest weight of each term per block. A search visits blocks
in order of the similarity they can reach at most and ends when no further block
can hold a nearer example, so it is exact. The neighbours vote with weights that
fall with distance, and the vote is calibrated on the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.llm.staging import staged
from velado.llm.words import text_buffers

#: Labelled examples learned from (those of smallest hashed id), a bound on the index's size.
EXAMPLES = 20_000
#: A term must stand in so many toxic examples, and be more than ``LEAST_RATIO`` times as frequent in toxic
#: examples as in others, with a chi-squared statistic of so much.
LEAST_TOXIC, LEAST_RATIO, LEAST_CHI2 = 5, 2, 12.0
#: A run is a term of its own for 1, 2, 4 and 8 occurrences in a text.
LEVELS = 4
NEIGHBOURS, BLOCK = 15, 64

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_SLICE_BYTES = 1 << 19


def _term_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, then the five-byte runs of some texts and the text of each run."""
    data, bounds = text_buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _SLICE_BYTES, side="right")) - 1)
        last = min(last, len(column))
        low = _LOWER[data[bounds[first] : bounds[last]]]
        codes = np.zeros(max(len(low) - 4, 0), dtype=np.uint64)
        for at in range(5 if len(codes) else 0):
            codes |= low[at : at + len(codes)] << np.uint64(8 * at)
        owner = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(bounds[first : last + 1]))
        whole = owner[: len(codes)] == owner[4:]
        yield first, codes[whole], owner[: len(codes)][whole]
        first = last


def _leveled(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of the runs of some texts, with the text and the number of occurrences of each."""
    own, counts = np.unique(codes << np.uint64(24) | owner.astype(np.uint64), return_counts=True)
    reached = [np.flatnonzero(counts >= 1 << level) for level in range(LEVELS)]
    terms = [own[at] >> np.uint64(24) | np.uint64(level << 40) for level, at in enumerate(reached)]
    at = np.concatenate(reached)
    return np.concatenate(terms), (own[at] & np.uint64((1 << 24) - 1)).astype(np.int64), counts[at]


def _choose_terms(examples: DataFrame) -> np.ndarray:
    """Terms that stand out in toxic examples (``text``, ``toxic``), by the chi-squared test.

    The test asks whether more of a term's examples are toxic than if toxic texts
    held it ``LEAST_RATIO`` times as often as others, so it works for any share of
    toxic examples.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for first, codes, owner in _term_runs(batch.column("text")):
                terms, owner, _ = _leveled(codes, owner)
                terms, place, counts = np.unique(terms, return_inverse=True, return_counts=True)
                hits = np.bincount(place, toxic[first + owner], minlength=len(terms)).astype(np.int64)
                columns = [pa.array(terms.view(np.int64)), pa.array(hits), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["term", "hits", "n"])

    toxic, total = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        return np.zeros(0, dtype=np.uint64)
    rate = LEAST_RATIO * toxic / (LEAST_RATIO * toxic + total - toxic)
    chi2 = F.pow(F.col("hits") / F.col("n") - rate, F.lit(2)) * F.col("n") / (rate * (1 - rate))
    terms = (
        examples.mapInArrow(count, "term bigint, hits bigint, n bigint")
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
        .where((F.col("hits") >= LEAST_TOXIC) & (F.col("hits") > rate * F.col("n")))
        .withColumn("chi2", chi2)
        .where(F.col("chi2") >= LEAST_CHI2)
        .select("term")
        .toPandas()["term"]
    )
    return np.sort(terms.to_numpy(dtype=np.int64).view(np.uint64))


class Terms:
    """Finds which of the chosen terms a text holds."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = terms
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self._slot(terms & np.uint64((1 << 40) - 1))] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)

    def held(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences of each term in each text, in that order."""
        found = [np.zeros((3, 0), np.int64)]
        for first, codes, owner in _term_runs(texts):
            likely = self.maybe[self._slot(codes)]
            terms, owner, times = _leveled(codes[likely], owner[likely])
            place = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
            known = self.terms[place] == terms
            found.append(np.stack([owner[known] + first, place[known], times[known]]))
        owner, place, times = np.concatenate(found, axis=1)
        order = np.lexsort((place, owner))
        return owner[order], place[order], times[order]


class Index:
    """Examples as unit vectors of weighted terms, in blocks with the highest weight of each term."""

    def __init__(self, ids: list[int], toxic: list[int], terms: list, counts: list, idf: np.ndarray) -> None:
        self.idf = idf
        vectors = [self.weigh(t, c) for t, c in zip(terms, counts, strict=True)]
        order = sorted(range(len(ids)), key=lambda i: (terms[i][int(np.argmax(vectors[i]))], ids[i]))
        self.ids, self.toxic = np.array(ids)[order], np.array(toxic, dtype=float)[order]
        self.blocks, self.highest = [], np.zeros((len(idf), -(-len(ids) // BLOCK)), dtype=np.float32)
        for number, at in enumerate(range(0, len(order), BLOCK)):
            own = order[at : at + BLOCK]
            held = np.unique(np.concatenate([terms[i] for i in own]))
            weights = np.zeros((len(held), len(own)))
            for column, i in enumerate(own):
                weights[np.searchsorted(held, terms[i]), column] = vectors[i]
            self.blocks.append((held, weights))
            self.highest[held, number] = np.nextafter(weights.max(axis=1).astype(np.float32), np.float32(2))

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.linalg.norm(weights)

    def nearest(self, terms: np.ndarray, counts: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples but ``skip``, the nearest first; cosine 0 is not near."""
        weights = self.weigh(terms, counts)
        reach = weights @ self.highest[terms]
        places, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] <= 0 or (len(cosines) == NEIGHBOURS and reach[block] < cosines[-1]):
                break
            held, table = self.blocks[block]
            place = np.searchsorted(held, terms).clip(max=len(held) - 1)
            known = held[place] == terms
            found = weights[known] @ table[place[known]]
            places = np.concatenate([places, np.arange(len(found)) + block * BLOCK])
            cosines = np.concatenate([cosines, found])
            near = (cosines > 0) & (places != skip)
            places, cosines = places[near], cosines[near]
            best = np.lexsort((places, -cosines))[:NEIGHBOURS]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours, each weighted by the inverse of its distance."""
        weights = 1 / (1.05 - cosines)
        return float(weights @ self.toxic[places] / weights.sum()) if len(places) else 0.0


def _calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from vote to the share of toxic examples around it."""
    parts = [np.flatnonzero((votes * 20).astype(int).clip(max=19) == part) for part in range(20)]
    groups = [(float(votes[g].mean()), float(toxic[g].sum() + 0.5), len(g) + 1.0) for g in parts if len(g)]
    merged: list[tuple[float, float, float]] = []
    for group in groups:  # neighbours that fall are pooled
        merged.append(group)
        while len(merged) > 1 and merged[-2][1] / merged[-2][2] >= merged[-1][1] / merged[-1][2]:
            (_, a, n), (x, b, m) = merged[-2:]
            merged[-2:] = [(x, a + b, n + m)]
    return np.array([x for x, _, _ in merged]), np.array([a / n for _, a, n in merged])


class Scorer:
    """A trained index with its calibration; ``base`` is the score of a text without any term."""

    def __init__(self, terms: Terms, idf: np.ndarray, examples: pd.DataFrame) -> None:
        self.terms, self.index = terms, None
        found, counts = examples["terms"].tolist(), examples["counts"].tolist()
        filled = np.flatnonzero([len(x) for x in found])
        ids, toxic = examples["id"].to_numpy(), examples["toxic"].to_numpy(dtype=float)
        rest = np.delete(toxic, filled) if len(filled) < len(toxic) else toxic
        self.base = float(rest.mean()) if len(rest) else 0.0
        if len(filled):
            vectors = [(found[i], counts[i]) for i in filled]
            self.index = Index(ids[filled].tolist(), toxic[filled].tolist(), *zip(*vectors, strict=True), idf)
            by_id = dict(zip(ids[filled].tolist(), vectors, strict=True))
            own = [self.index.nearest(*by_id[i], skip=n) for n, i in enumerate(self.index.ids.tolist())]
            self.curve = _calibration(np.array([self.index.vote(*x) for x in own]), self.index.toxic)

    def score(self, texts: pa.Array) -> list[dict]:
        """Score and nearest examples of each text."""
        owner, terms, counts = self.terms.held(texts)
        rows = [{"score": self.base, "evidence": []} for _ in range(len(texts))]
        known: dict[bytes, dict] = {}
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        for n in np.unique(owner).tolist() if self.index else ():
            part = slice(cuts[n], cuts[n + 1])
            key = terms[part].tobytes() + counts[part].tobytes()
            if key not in known:
                places, cosines = self.index.nearest(terms[part], counts[part])
                near = zip(self.index.ids[places].tolist(), cosines.tolist(), self.index.toxic[places].tolist(), strict=True)
                known[key] = {
                    "score": float(np.interp(self.index.vote(places, cosines), *self.curve)),
                    "evidence": [{"id": i, "similarity": x, "toxic": int(y)} for i, x, y in near],
                }
            rows[n] = known[key]
        return rows


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Broadcast:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names, and send the result to the executors.

    Document frequencies are counted over all of ``docs``. Rows with a null id or
    label are no examples; an id labelled twice counts as toxic if either label
    says so. Without examples of both kinds no term is learned, and every text
    scores the share of toxic examples, or 0 without any.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{text_column}`").alias("text"))
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(EXAMPLES)
    )
    examples = staged(texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]), "toxicity-examples")
    terms = Terms(_choose_terms(examples))
    shared, size = context.broadcast(terms), len(terms.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 1, dtype=np.int64)  # the last place counts texts
        for batch in batches:
            _, held, _ = shared.value.held(batch.column("text"))
            totals += np.append(np.bincount(held, minlength=size), len(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(totals)], names=["term", "n"])

    counts = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    totals = np.zeros(size + 1)
    for row in counts.collect():
        totals[row["term"]] = row["n"]
    idf = np.log((totals[-1] + 1) / (totals[:-1] + 1)) + 0.1

    @F.arrow_udf("terms array<bigint>, counts array<bigint>")
    def held(values: pa.Array) -> pa.Array:
        owner, *columns = shared.value.held(values)
        bounds = pa.array(np.searchsorted(owner, np.arange(len(values) + 1)).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(c)) for c in columns], ["terms", "counts"])

    reduced = examples.select("id", "toxic", held("text").alias("held")).select("id", "toxic", "held.terms", "held.counts")
    return context.broadcast(Scorer(terms, idf, reduced.orderBy("id").toPandas()))


def toxicity_of(text: Column, scorer: Broadcast) -> Column:
    """Column with ``score`` (0 to 1, higher for toxic) and ``evidence``, the nearest examples.

    Each example comes with its id, similarity and label, the nearest first. A
    text without any learned term, such as a null or empty one, scores the share
    of toxic examples among those without a term, and has no evidence.
    """

    @F.arrow_udf("score double, evidence array<struct<id:bigint,similarity:double,toxic:int>>")
    def scored(texts: pa.Array) -> pa.Array:
        example = pa.struct([("id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])
        return pa.array(scorer.value.score(texts), pa.struct([("score", pa.float64()), ("evidence", pa.list_(example))]))

    return scored(text)
