"""Language identification with a Kneser-Ney character model per language.

A text is read as lower-case letters, with everything between words as one
space. Each language has an interpolated Kneser-Ney model over four characters,
estimated from counts over all training texts. A text gets the language whose
model needs the fewest nats per character. All models share one sorted array of
character runs with a column of log probabilities per language; runs in no
model back off to shorter ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velado.llm.staging import staged

#: Characters of the longest runs, and runs of each length that a model sent to the workers holds per language.
ORDER, RUNS_PER_LANGUAGE = 4, 400_000
#: Values tried for the sharpness of chances.
SHARPNESS = np.geomspace(1, 256, 25)
#: Name of the language of a text without letters.
UNDETERMINED = "und"

_DISCOUNT, _ALPHABET = 0.75, 1 << 16
_SLICE_CHARACTERS = 1 << 20
_POINTS = 0x110000
#: Letter of each code point, a space for all others; letters beyond the alphabet count as its last one.
_letters = np.fromiter(
    (min(ord(c.lower()[0]), _ALPHABET - 1) if (c := chr(i)).isalpha() else 32 for i in range(_POINTS)),
    dtype=np.uint64,
    count=_POINTS,
)
_letters[0] = 0  # stands before a text


class Runs(NamedTuple):
    """Character runs of consecutive texts; text i has ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray


def character_runs(texts: list[str | None]) -> Iterator[Runs]:
    """For each character of each text its code together with the ``ORDER - 1`` before it."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and size < _SLICE_CHARACTERS:
            size += len(texts[last] or "")
            last += 1
        pad = "\0" * (ORDER - 1)
        joined = "".join(pad + (t or "").replace("\0", " ") for t in texts[first:last])
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
        letters = _letters[points]
        keep = np.ones(len(letters), dtype=bool)
        keep[1:] = (letters[1:] != 32) | ((letters[:-1] != 32) & (letters[:-1] != 0))
        letters = letters[keep]
        codes = letters.copy()
        for back in range(1, ORDER):
            codes[back:] |= letters[:-back] << np.uint64(16 * back)
        inside = letters != 0
        owner = np.cumsum(~inside) // (ORDER - 1) - 1
        bounds = np.searchsorted(owner[inside], np.arange(last - first + 1))
        has_letter = np.bincount(owner[letters > 32], minlength=last - first) > 0
        yield Runs(codes[inside], bounds, has_letter)
        first = last


def _run_counts(texts: DataFrame) -> DataFrame:
    """How often each run occurs in each language: ``lang``, ``run``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs)):
                for runs in character_runs([texts[i] for i in np.flatnonzero(langs == lang)]):
                    codes, counts = np.unique(runs.codes, return_counts=True)
                    if lang in totals:
                        codes, place = np.unique(np.concatenate([totals[lang][0], codes]), return_inverse=True)
                        counts = np.bincount(place, np.concatenate([totals[lang][1], counts])).astype(np.int64)
                    totals[lang] = codes, counts
        for lang, (codes, counts) in totals.items():
            for at in range(0, len(codes), 1 << 16):
                part = slice(at, at + (1 << 16))
                names = pa.array([lang] * len(codes[part]), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(codes[part].view(np.int64)), pa.array(counts[part])], names=["lang", "run", "n"]
                )

    return texts.mapInArrow(count, "lang string, run bigint, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _shares(counts: DataFrame) -> DataFrame:
    """Kneser-Ney estimates from all runs: ``lang``, ``length``, ``run``, ``n`` and the discounted ``share``.

    The longest runs count how often they occur, shorter ones how many characters may stand before them.
    The share is that of the last character among those that follow the ones before it."""
    found = []
    for length in range(ORDER, 0, -1):
        counts = staged(counts, f"runs-{length}")
        following = Window.partitionBy("lang", F.shiftrightunsigned("run", 16))  # at most the alphabet
        share = (F.col("n") - _DISCOUNT) / F.sum("n").over(following)
        found.append(counts.select("lang", F.lit(length).alias("length"), "run", "n", share.alias("share")))
        shorter = F.col("run").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))
        counts = counts.groupBy("lang", shorter.alias("run")).agg(F.count("*").alias("n"))
    return staged(reduce(DataFrame.unionByName, found), "run-shares")


def _frequent(shares: DataFrame) -> DataFrame:
    """Without the rarest runs of each language and length that has more than ``RUNS_PER_LANGUAGE``.

    Runs go by powers of two of their counts, so only these are sorted."""
    power = F.floor(F.log2("n")).alias("power")
    sizes = defaultdict(list)
    for row in shares.groupBy("lang", "length", power).count().orderBy(F.desc("power")).collect():
        sizes[row["lang"], row["length"]].append((row["power"], row["count"]))
    for (lang, length), powers in sizes.items():
        held = np.cumsum([count for _, count in powers])
        if held[-1] > RUNS_PER_LANGUAGE:
            least = 2 ** (powers[int((held <= RUNS_PER_LANGUAGE).sum())][0] + 1)
            shares = shares.where(~((F.col("lang") == lang) & (F.col("length") == length) & (F.col("n") < least)))
    return shares


class _Level(NamedTuple):
    """Runs of one length with the discounted share of each, and what each context leaves to shorter runs."""

    runs: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def _level(runs: np.ndarray, share: np.ndarray) -> _Level:
    """What the runs at hand do not take is left to shorter ones: the discount, and the shares of runs not sent along."""
    contexts, owner = np.unique(runs >> np.uint64(16), return_inverse=True)
    return _Level(runs, share, contexts, 1 - np.bincount(owner, share, len(contexts)))


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return place, keys[place] == wanted


def _probability(levels: list[_Level], codes: np.ndarray) -> np.ndarray:
    """Interpolated probability of the last character of each run, given those before it."""
    result = np.full(len(codes), 1 / _ALPHABET)
    for length, level in zip(range(1, ORDER + 1), reversed(levels), strict=True):
        own = codes & np.uint64((1 << 16 * length) - 1)
        place, known = _place(level.contexts, own >> np.uint64(16))
        result[known] *= level.left[place[known]]
        place, known = _place(level.runs, own)
        result[known] += level.share[place[known]]
    return result


class Model:
    """Character models of several languages, each given as the levels of its runs, the longest first."""

    def __init__(self, levels: dict[str, list[_Level]]) -> None:
        self.languages = sorted(levels)
        self.levels = [levels[lang] for lang in self.languages]
        self.runs = np.unique(np.concatenate([levels[0].runs for levels in self.levels]))
        self.logs = self._log_probabilities(self.runs).astype(np.float32)
        self.sharpness, self.limits = 1.0, np.full(len(self.languages), np.inf)

    def _log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        return np.log(np.column_stack([_probability(levels, codes) for levels in self.levels]))

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each model, and whether the text has a letter."""
        rows, letters = [], []
        for runs in character_runs(texts):
            place, known = _place(self.runs, runs.codes)
            logs = self.logs[place]
            if not known.all():
                unseen, back = np.unique(runs.codes[~known], return_inverse=True)
                logs[~known] = self._log_probabilities(unseen)[back]
            filled = np.flatnonzero(np.diff(runs.bounds))
            sums = np.zeros((len(runs.bounds) - 1, len(self.languages)))
            if len(filled):
                sums[filled] = np.add.reduceat(logs, runs.bounds[filled], axis=0, dtype=np.float64)
            rows.append(-sums / np.maximum(np.diff(runs.bounds), 1)[:, None])
            letters.append(runs.has_letter)
        return np.concatenate(rows), np.concatenate(letters)

    def chances(self, entropies: np.ndarray, sharpness: float) -> np.ndarray:
        odds = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def fit(self, texts: list[str | None], languages: list[str]) -> list[dict | None]:
        """Entropy of each text under its own language, and the loss of its chance at each sharpness; null without letters."""
        entropies, letters = self.entropies(texts)
        places = {lang: n for n, lang in enumerate(self.languages)}
        truth, rows = np.array([places.get(lang, -1) for lang in languages], dtype=int), np.arange(len(languages))
        losses = np.column_stack([-np.log(self.chances(entropies, s)[rows, truth] + 1e-12) for s in SHARPNESS])
        fits = zip(entropies[rows, truth].tolist(), losses.tolist(), letters & (truth >= 0), strict=True)
        return [{"entropy": entropy, "losses": loss} if known else None for entropy, loss, known in fits]

    def calibrate(self, limits: dict[str, float], losses: np.ndarray) -> None:
        """Set the limit of each language, and the lowest sharpness whose mean loss is nearly as low as any."""
        self.sharpness = float(SHARPNESS[np.flatnonzero(losses <= losses.min() + 0.01)[0]])
        for lang, limit in limits.items():
            self.limits[self.languages.index(lang)] = limit


def train(texts: DataFrame) -> Broadcast:
    """Estimate the models from ``texts`` (``text``, ``lang``) and send them to the executors.

    Shares are taken from the runs of all texts. Of a language with very many runs
    the rarest are not sent along; their shares go to the shorter runs that they end with.

    All texts also set the sharpness of scores and, per language, the entropy
    that 99.5 % of its texts stay under, so neither depends on the order of rows.

    Rows with a null language or text are left out; without any row left there
    is no language to choose from and a ``ValueError`` is raised.
    """
    texts = texts.where("lang is not null and text is not null").select("text", "lang")
    table = _frequent(_shares(_run_counts(texts))).select("lang", "length", "run", "share").toPandas()
    if table.empty:
        raise ValueError("no training text has a language")
    levels = {lang: [_level(np.zeros(0, np.uint64), np.zeros(0))] * ORDER for lang in table["lang"].unique()}
    for (lang, length), rows in table.groupby(["lang", "length"]):
        runs = rows["run"].to_numpy().view(np.uint64)
        order = np.argsort(runs)
        levels[lang][ORDER - length] = _level(runs[order], rows["share"].to_numpy()[order])
    model = Model(levels)
    context = texts.sparkSession.sparkContext
    raw = context.broadcast(model)

    @F.arrow_udf("entropy double, losses array<double>")
    def fit(values: pa.Array, langs: pa.Array) -> pa.Array:
        kind = pa.struct([("entropy", pa.float64()), ("losses", pa.list_(pa.float64()))])
        return pa.array(raw.value.fit(values.to_pylist(), langs.to_pylist()), kind)

    fits = texts.select("lang", fit("text", "lang").alias("fit")).select("lang", "fit.*")
    rounded = F.ceil(F.col("entropy") * 1_000) / 1_000  # few distinct values, so that the exact percentile stays small
    sums = [F.sum(F.col("losses")[n]) for n in range(len(SHARPNESS))]
    limit = F.percentile(rounded, F.lit(0.995)).alias("limit")
    found = fits.groupBy("lang").agg(limit, F.count("entropy").alias("n"), F.array(*sums).alias("losses"))
    rows = [row for row in found.orderBy("lang").collect() if row["n"]]  # others have no text with a letter
    if rows:
        losses = np.sum([row["losses"] for row in rows], axis=0) / sum(row["n"] for row in rows)
        model.calibrate({row["lang"]: row["limit"] for row in rows}, losses)
    return context.broadcast(model)


def language_of(text: Column, model: Broadcast) -> Column:
    """Column with ``language``, ``score`` and ``accepted`` for each whole text.

    ``score`` (0 to 1) is the chance of the language among those learned.
    ``accepted`` is false where even the best model fits the text worse than
    nearly all of its own training texts, as with a language that was not
    learned. A text that is null or has no letter is ``und`` with score 0, not
    accepted. Languages that fit equally well go by name.
    """

    @F.arrow_udf("language string, score double, accepted boolean")
    def identified(texts: pa.Array) -> pa.Array:
        own = model.value
        entropies, letters = own.entropies(texts.to_pylist())
        best = entropies.argmin(axis=1)
        rows = np.arange(len(best))
        score = np.where(letters, own.chances(entropies, own.sharpness)[rows, best], 0.0)
        accepted = letters & (entropies[rows, best] <= own.limits[best])
        names = [own.languages[b] if has else UNDETERMINED for b, has in zip(best, letters, strict=True)]
        columns = [pa.array(names, pa.string()), pa.array(score), pa.array(accepted)]
        return pa.StructArray.from_arrays(columns, names=["language", "score", "accepted"])

    return identified(text)
