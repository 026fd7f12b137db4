"""Names of persons, places and organizations, found by a model trained on marked texts.

The model is an averaged perceptron that labels the tokens of a text, and the
Viterbi algorithm picks the best sequence of labels. It looks at each word, its
shape and the words around it, so it also finds names that stand in no
dictionary.

Training runs on the executors. The marked texts are dealt into shards; in every
round each shard trains from the same weights, and the results are averaged. The
marked texts are a bounded sample; any table can be searched with the model.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

ENTITIES = ("PERSON", "LOCATION", "ORGANIZATION")
#: Marked texts used at most; beyond, those with the smallest hashed key.
MOST_EXAMPLES = 50_000
SHARDS, ROUNDS = 4, 4
#: Texts after whose labels the weights are adjusted.
TEXTS_PER_STEP = 8
#: Characters labelled at a time, which bounds the memory of a task.
CHARACTERS_AT_ONCE = 1 << 20

_TOKEN = re.compile(r"[^\W\d_][\w\u0300-\u036f]*|\d+|\S")
_WEIGHTS = 1 << 17
_NEVER = np.float32(-1e9)

SPANS = ArrayType(StructType().add("entity", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("score", DoubleType()))


class Tokens(NamedTuple):
    """The tokens of several texts, one text behind the other."""

    bounds: np.ndarray  # text i has the tokens bounds[i] to bounds[i + 1]
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray  # one row per kind of feature, one column per token


class Weights(NamedTuple):
    features: np.ndarray  # of each hashed feature for each label
    follow: np.ndarray  # of each label after another


class NameModel(NamedTuple):
    """A trained model, with the precision and recall of each entity on texts that it did not learn from."""

    weights: Broadcast
    entities: tuple[str, ...]
    precision: dict[str, float]
    recall: dict[str, float]


@lru_cache(maxsize=1 << 16)
def _word_codes(word: str) -> tuple[int, int, int]:
    """Codes of a word in lower case, of its last letters and of its shape."""
    word = unicodedata.normalize("NFC", word)
    if word[0].isdigit():
        shape = 10 + min(len(word), 9)
    elif not word[0].isalpha():
        shape = 100 + ord(word[0]) % 1000
    else:
        shape = 1 if word.islower() else 2 if word.isupper() and len(word) > 1 else 3
    low = "0" if word[0].isdigit() else word.lower()
    return crc32(low.encode()), crc32(low[-3:].encode()), shape


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokens of the texts with their hashed features."""
    found = [list(_TOKEN.finditer(t)) for t in texts]
    bounds = np.cumsum([0, *map(len, found)])
    starts = np.array([m.start() for ms in found for m in ms], dtype=np.int64)
    ends = np.array([m.end() for ms in found for m in ms], dtype=np.int64)
    codes = np.array([_word_codes(m.group()) for ms in found for m in ms], dtype=np.uint64).reshape(-1, 3)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    place = np.arange(len(owner))

    def at(column: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The column at other places; 0 outside the token's own text."""
        inside = np.clip(places, 0, max(len(owner) - 1, 0))
        return np.where((inside == places) & (owner[inside] == owner), column[inside], 0).astype(np.uint64)

    word, ending, shape = codes.T
    name_like = (shape == 2) | (shape == 3)
    # The nearest words on both sides that do not look like a name: the context of a name of several words.
    before = np.concatenate([[-1], np.maximum.accumulate(np.where(name_like, -1, place))[:-1]]) if len(place) else place
    after = np.minimum.accumulate(np.where(name_like, len(place), place)[::-1])[::-1]
    words = {i: at(word, place + i) for i in (-2, -1, 1, 2)}
    shapes = {i: at(shape, place + i) for i in (-2, -1, 1, 2)}
    left, right = at(word, before), at(word, after)
    kinds = [
        (word,), (ending, shape), (shape, shapes[-1], shapes[1]), (words[-1], shape), (words[1], shape),
        (words[-1], word), (word, words[1]), (words[-2], words[-1], shape), (shape, words[1], words[2]),
        (left, shape), (right, shape), (left, right, shape), (at(word, before - 1), left, shape),
        (right, at(word, after + 1), shape), (shapes[-2], shapes[-1], shape, shapes[1], shapes[2]),
    ]
    features = np.empty((len(kinds), len(place)), dtype=np.int64)
    for k, parts in enumerate(kinds):
        mixed = np.full(len(place), k + 1, dtype=np.uint64)
        for part in parts:
            mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        features[k] = mixed % np.uint64(_WEIGHTS)
    return Tokens(bounds, starts, ends, features)


def best_labels(features: np.ndarray, bounds: np.ndarray, weights: Weights) -> np.ndarray:
    """The best sequence of labels for each text, all texts advancing together."""
    scores = np.zeros((features.shape[1], weights.features.shape[1]), dtype=np.float32)
    for kind in features:
        scores += weights.features[kind]
    lengths = np.diff(bounds)
    texts = np.argsort(-lengths, kind="stable")
    first, lengths = bounds[texts], lengths[texts]
    origin = np.zeros(scores.shape, dtype=np.int8)
    labels = np.zeros(len(scores), dtype=np.int64)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts with more than so many tokens
    for step in range(longest):
        at = first[: active[step]] + step
        if step == 0:
            scores[at] += weights.follow[0]  # a text begins as after a token outside names
        else:
            ways = scores[at - 1][:, :, None] + weights.follow
            origin[at] = ways.argmax(axis=1)
            scores[at] += ways.max(axis=1)
    for step in range(longest - 1, -1, -1):
        at, ending = first[: active[step]] + step, int(active[step + 1]) if step + 1 < longest else 0
        labels[at[ending:]] = scores[at[ending:]].argmax(axis=1)
        labels[at[:ending]] = origin[at[:ending] + 1, labels[at[:ending] + 1]]
    return labels


def new_weights(entities: int) -> Weights:
    """Label 0 is outside names; 2k + 1 begins a name of entity k and 2k + 2 continues it."""
    labels = 2 * entities + 1
    follow = np.zeros((labels, labels), dtype=np.float32)
    for inside in range(2, labels, 2):
        follow[:, inside] = _NEVER
        follow[[inside - 1, inside], inside] = 0
    return Weights(np.zeros((_WEIGHTS, labels), dtype=np.float32), follow)


def marked_labels(tokens: Tokens, spans: Sequence[Sequence[dict]], entities: Sequence[str]) -> np.ndarray:
    """Labels of the tokens according to the spans that people marked."""
    labels = np.zeros(len(tokens.starts), dtype=np.int64)
    for i, marked in enumerate(spans):
        first, last = tokens.bounds[i], tokens.bounds[i + 1]
        for span in marked:
            if span["entity"] in entities:
                inside = first + np.flatnonzero((tokens.starts[first:last] < span["end"]) & (tokens.ends[first:last] > span["start"]))
                labels[inside] = 2 * entities.index(span["entity"]) + 2
                labels[inside[:1]] -= 1
    return labels


def train_round(tokens: Tokens, labels: np.ndarray, weights: Weights, seed: int) -> tuple[Weights, Weights]:
    """One pass over the texts: the weights at its end and their average over all steps."""
    now = Weights(weights.features.copy(), weights.follow.copy())
    late = Weights(np.zeros_like(now.features), np.zeros_like(now.follow))  # changes, each times the steps before it
    order = np.random.default_rng(seed).permutation(len(tokens.bounds) - 1)
    steps = [order[i : i + TEXTS_PER_STEP] for i in range(0, len(order), TEXTS_PER_STEP)]
    for done, texts in enumerate(steps):
        places = np.concatenate([np.arange(tokens.bounds[t], tokens.bounds[t + 1]) for t in texts])
        bounds = np.cumsum([0, *(tokens.bounds[texts + 1] - tokens.bounds[texts])])
        features, wanted = tokens.features[:, places], labels[places]
        found = best_labels(features, bounds, now)
        wrong = np.flatnonzero(found != wanted)
        for chosen, change in ((wanted, 1), (found, -1)):
            before = np.concatenate([[0], chosen[:-1]])
            before[bounds[:-1][bounds[:-1] < len(before)]] = 0
            for target, weight in ((now, change), (late, change * done)):
                np.add.at(target.features, (features[:, wrong], chosen[wrong]), weight)
                if len(wrong):
                    np.add.at(target.follow, (before, chosen), weight)
    return now, Weights(*(n - x / max(len(steps), 1) for n, x in zip(now, late, strict=True)))


def _shard_round(weights: Broadcast, entities: tuple[str, ...], turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def one_shard(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = tokenize(rows["text"].tolist())
        labels = marked_labels(tokens, rows["spans"].tolist(), entities)
        return pd.DataFrame([[x.tobytes() for result in train_round(tokens, labels, weights.value, turn) for x in result]])

    return one_shard


def _train(marked: DataFrame, entities: tuple[str, ...]) -> Weights:
    """``marked`` has ``shard``, ``text`` and ``spans``. At most ``SHARDS`` rows of weights reach the driver in a round."""
    context, weights, averages = marked.sparkSession.sparkContext, new_weights(len(entities)), []
    dealt = marked.repartition(2 * SHARDS, "shard")  # a stated number keeps Spark from merging small shards into one task
    for turn in range(ROUNDS):
        shared = context.broadcast(weights)

        shards = dealt.groupBy("shard").applyInPandas(_shard_round(shared, entities, turn), "f binary, g binary, h binary, i binary").collect()
        if not shards:
            break
        mixed = [np.mean([np.frombuffer(s[k], dtype=np.float32) for s in shards], axis=0) for k in range(4)]
        shapes = [weights.features.shape, weights.follow.shape]
        weights = Weights(*(m.reshape(shape) for m, shape in zip(mixed[:2], shapes, strict=True)))
        averages.append(Weights(*(m.reshape(shape) for m, shape in zip(mixed[2:], shapes, strict=True))))
        shared.unpersist()
    later = averages[len(averages) // 2 :] or [weights]
    return Weights(*(np.mean(x, axis=0, dtype=np.float32) for x in zip(*later, strict=True)))


def label_texts(texts: Sequence[str | None], weights: Weights, entities: Sequence[str]) -> list[list[tuple[str, int, int]]]:
    """Names in each text as (entity, start, end)."""
    texts = [t or "" for t in texts]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    sizes = np.cumsum([0, *map(len, texts)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + CHARACTERS_AT_ONCE, side="right")) - 1)
        tokens = tokenize(texts[first:last])
        labels = best_labels(tokens.features, tokens.bounds, weights)
        begins = np.flatnonzero(labels % 2 == 1)
        stops = np.append(np.flatnonzero((labels == 0) | (labels % 2 == 1)), len(labels))
        ends = stops[np.searchsorted(stops, begins, side="right")]
        # A name ends with its text, even where the next text begins with a name.
        owner = np.searchsorted(tokens.bounds, begins, side="right") - 1
        for text, begin, end in zip(owner, begins, np.minimum(ends, tokens.bounds[owner + 1]), strict=True):
            entity = entities[(labels[begin] - 1) // 2]
            found[first + text].append((entity, int(tokens.starts[begin]), int(tokens.ends[end - 1])))
        first = last
    return found


def _names(model: NameModel) -> Callable[..., Column]:
    weights, entities, precision = model.weights, model.entities, model.precision

    @F.pandas_udf(SPANS)
    def names(texts: pd.Series) -> pd.Series:
        found = label_texts(texts.tolist(), weights.value, entities)
        keys = ("entity", "start", "end", "score")
        return pd.Series([[dict(zip(keys, (*n, precision.get(n[0], 0.0)))) for n in ns] for ns in found], dtype=object)

    return names


def train_names(
    marked: DataFrame, key_column: str, text_column: str, spans_column: str, entities: tuple[str, ...] = ENTITIES
) -> NameModel:
    """Train a model on texts in which people marked the names.

    ``spans_column`` holds ``array<struct<start,end,entity>>`` in code points.
    Rows that repeat a key count once; rows without key, text or spans are left
    out. A fifth of the texts, by a hash of their key, is held out to measure
    precision and recall. Without texts to learn from nothing is found.
    """
    rows = marked.select(F.col(key_column).alias("key"), F.col(text_column).alias("text"), F.col(spans_column).alias("spans"))
    rows = rows.dropna().groupBy("key").agg(F.min(F.struct("text", "spans")).alias("row")).select("key", "row.*")
    rows = rows.withColumn("hash", F.xxhash64("key")).orderBy("hash", "key").limit(MOST_EXAMPLES)
    rows = rows.select("text", "spans", F.pmod("hash", F.lit(5)).alias("fold"), F.pmod(F.shiftright("hash", 8), F.lit(SHARDS)).alias("shard"))
    weights = _train(rows.where("fold != 0"), entities)
    model = NameModel(marked.sparkSession.sparkContext.broadcast(weights), entities, {}, {})

    def kinds(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["entity"].alias("entity"), s["start"].cast("int"), s["end"].cast("int")))

    held = rows.where("fold = 0").select(kinds("spans").alias("marked"), _names(model)("text").alias("found"))
    held = held.select("marked", kinds("found").alias("found")).withColumn("right", F.array_intersect("marked", "found"))

    def number(spans: str, entity: str) -> Column:
        return F.sum(F.size(F.filter(spans, lambda s: s["entity"] == entity))).alias(f"{spans}_{entity}")

    counts = held.agg(*(number(spans, e) for spans in ("marked", "found", "right") for e in entities)).first()

    def share(of: str) -> dict[str, float]:
        return {e: (counts[f"right_{e}"] or 0) / (counts[f"{of}_{e}"] or 1) for e in entities}

    return model._replace(precision=share("found"), recall=share("marked"))


def find_names(df: DataFrame, text_column: str, model: NameModel, keep: Sequence[str] = ()) -> DataFrame:
    """One row per name: ``keep`` columns, ``entity``, ``start``, ``end``, ``score`` and ``match``.

    Offsets count code points. The score is the precision that the model reached
    for the entity on held-out texts. Null and empty texts have no names."""
    found = df.select(*keep, F.col(text_column).alias("_text"), F.explode(_names(model)(F.col(text_column))).alias("_name"))
    match = F.substring(F.col("_text"), F.col("_name.start") + 1, F.col("_name.end") - F.col("_name.start"))
    return found.select(*keep, "_name.*", match.alias("match"))
