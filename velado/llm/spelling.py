"""Spelling variants: rare words that lie one edit away from a much more frequent one.

Words are arranged in a trie by how often each group of letters occurs in them,
one level per group. One inserted, deleted or replaced letter changes these
counts by a surplus of at most one and a deficit of at most one. So a
depth-first search that may spend one of each finds every neighbour of a word,
and only words in the leaves that it reaches are compared letter by letter.

The first levels of the trie deal the words to tasks. A word is also sent to the
branches that its search would enter, so each task searches a branch alone. As
many levels are used as it takes to keep branches small.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.llm.staging import staged

#: Letters counted together, one level of the trie for each group; all other letters make one more level.
LETTER_GROUPS = (*"etaoinsrhlducmfpgwybvk", "xqjz")
#: Words of a branch that one task may hold; with more, the next level deals them out as well.
BRANCH_WORDS = 50_000
#: Pairs of words compared at once.
PAIRS_AT_ONCE = 1 << 18
#: Letters of a word compared with NumPy; longer words are compared one by one.
WIDTH = 64

_GROUP_OF = np.full(256, len(LETTER_GROUPS))
for _level, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[list(_letters.encode())] = _level


def word_counts(docs: DataFrame, text_column: str, least_letters: int, least_count: int) -> DataFrame:
    """Words of the texts with their occurrences: ``word``, ``n``.

    A word is a run of Latin letters (A to Z and U+00C0 to U+00FF), with A to Z lowered."""
    text = F.translate(F.col(f"`{text_column}`"), string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), 0)
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _branch(depth: int) -> list[Column]:
    """How often the letters of each of the first ``depth`` groups occur in ``word``."""
    return [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS[:depth]]


def _entered(depth: int) -> Column:
    """Branches that the search for neighbours of ``word`` enters, besides its own."""
    own = _branch(depth)
    steps = [{i: 1} for i in range(depth)] + [{i: 1, j: -1} for i, j in combinations(range(depth), 2)]
    return F.array(*(F.array(*(count + step.get(i, 0) for i, count in enumerate(own))) for step in steps))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each group of letters occurs in each word."""
    levels = len(LETTER_GROUPS) + 1
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    groups = _GROUP_OF[np.frombuffer(b"".join(words), dtype=np.uint8)]
    return np.bincount(owner * levels + groups, minlength=len(words) * levels).reshape(-1, levels)


class LetterTrie:
    """The first ``stored`` of the given words by their letter counts, searched for neighbours of all of them."""

    def __init__(self, words: list[bytes], stored: int) -> None:
        self.words, self.stored = words, stored
        self.counts = letter_counts(words)
        self.base = int(self.counts.max()) + 3  # neither one more nor one less than a count can name another node
        self.levels, node = [], np.zeros(stored, dtype=np.int64)
        for count in self.counts[:stored].T:
            keys, node = np.unique(node * self.base + count, return_inverse=True)
            self.levels.append(keys)
        self.members = np.argsort(node, kind="stable")
        self.bounds = np.searchsorted(node[self.members], np.arange(len(self.levels[-1]) + 1))
        self.lengths = np.array([len(w) for w in words])
        width = -(-min(int(self.lengths.max()) + 1, WIDTH) // 8) * 8
        self.letters = np.array(words, dtype=f"S{width}").view(np.uint8).reshape(-1, width)

    def _descend(
        self, level: int, word: np.ndarray, node: np.ndarray, surplus: bool, deficit: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool, bool]]:
        """Leaves within the budget. A deficit comes after the surplus, so each pair of words is met from one side only."""
        if level == len(self.levels):
            yield word, node, surplus, deficit
            return
        keys, here = self.levels[level], node * self.base + self.counts[word, level]
        for step, allowed in ((0, True), (1, not surplus), (-1, surplus and not deficit)):
            if allowed:
                place = np.searchsorted(keys, here + step)
                place[place == len(keys)] = 0
                found = keys[place] == here + step
                if found.any():
                    yield from self._descend(level + 1, word[found], place[found], surplus or step > 0, deficit or step < 0)

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words one edit apart, each pair once; the second is a stored word."""
        start = np.arange(len(self.words))
        for word, leaf, surplus, deficit in self._descend(0, start, np.zeros(len(start), dtype=np.int64), False, False):
            sizes = self.bounds[leaf + 1] - self.bounds[leaf]
            ends = np.cumsum(sizes)
            for first in range(0, int(ends[-1]), PAIRS_AT_ONCE):
                pair = np.arange(first, min(first + PAIRS_AT_ONCE, int(ends[-1])))
                hit = np.searchsorted(ends, pair, side="right")
                left, right = word[hit], self.members[self.bounds[leaf[hit]] + pair - (ends[hit] - sizes[hit])]
                if not surplus:  # equal counts: both words are stored here
                    left, right = left[left < right], right[left < right]
                near = self._one_edit(left, right, longer=surplus and not deficit)
                yield left[near], right[near]

    def _one_edit(self, left: np.ndarray, right: np.ndarray, longer: bool) -> np.ndarray:
        """Places of the pairs that differ by one replaced letter or, if ``longer``, by one more letter on the right."""
        width = self.letters.shape[1]
        long = self.lengths[right] >= width
        slow = [i for i in np.flatnonzero(long) if one_edit(self.words[left[i]], self.words[right[i]])]
        quick = np.flatnonzero(~long)
        if longer:
            a, b = self.letters[left[quick]], self.letters[right[quick]]
            first = (a != b).argmax(axis=1)
            moved = (a[:, :-1] != b[:, 1:])[:, ::-1]
            last = np.where(moved.any(axis=1), width - 2 - moved.argmax(axis=1), -1)
            quick = quick[last < first]
        else:
            eights = self.letters.view(np.uint64)
            quick = quick[np.count_nonzero(eights[left[quick]] != eights[right[quick]], axis=1) == 1]
            differ = self.letters[left[quick]] != self.letters[right[quick]]
            quick = quick[np.count_nonzero(differ, axis=1) == 1]
        return np.concatenate([quick, np.array(slow, dtype=np.int64)])


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1 :] == b[same + 1 :] or a[same:] == b[same + 1 :] or a[same + 1 :] == b[same:])


def _near_in_branch(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a branch, or sent to it: its neighbours found here, and the most frequent of them."""
    rows = rows.sort_values("home", ascending=False, kind="stable")
    names, n, stored = rows["word"].to_numpy(dtype=object), rows["n"].to_numpy(), int(rows["home"].sum())
    pairs = list(LetterTrie([w.encode("latin-1") for w in names], stored).neighbours()) if stored else []
    if not pairs:
        return pd.DataFrame({"word": [], "near": [], "best": [], "best_n": []}, dtype=object)
    left, right = (np.concatenate(x) for x in zip(*pairs, strict=True))
    left, right = np.concatenate([left, right]), np.concatenate([right, left])
    rank = np.empty(len(names), dtype=np.int64)
    rank[np.argsort(names.astype(str), kind="stable")] = np.arange(len(names))
    order = np.lexsort((rank[right], -n[right], left))
    word, first, count = np.unique(left[order], return_index=True, return_counts=True)
    best = right[order][first]
    found = pd.DataFrame({"word": names[word], "near": count, "best": names[best], "best_n": n[best]}, dtype=object)
    return found.astype({"near": "int64", "best_n": "int64"})


def _near_words(words: DataFrame) -> DataFrame:
    """Neighbours of each word that has any: ``word``, ``n_near``, and of the most frequent one ``best`` and ``best_n``."""
    depth = 2
    while depth < len(LETTER_GROUPS):
        largest = words.groupBy(F.array(*_branch(depth))).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= BRANCH_WORDS:
            break
        depth += 1
    home = words.select("word", "n", F.lit(True).alias("home"), F.array(*_branch(depth)).alias("branch"))
    sent = words.select("word", "n", F.lit(False).alias("home"), F.explode(_entered(depth)).alias("branch"))
    found = home.unionByName(sent).groupBy("branch")
    found = found.applyInPandas(_near_in_branch, "word string, near bigint, best string, best_n bigint")
    best = F.min_by(F.struct("best", "best_n"), F.struct(-F.col("best_n"), F.col("best")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("most")).select("word", "n_near", "most.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``, as ``root``.

    Every step doubles the way that each row looks ahead. Forms grow in frequency, so there are no circles."""
    ahead = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = staged(ahead.select("word", "root").join(further, "root", "left"), "spelling-roots")
        if not ahead.where("next is not null").limit(1).count():
            return ahead.select("word", "root")
        ahead = ahead.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Group the words of a corpus by the spelling they are a variant of.

    Words are runs of Latin letters with at least ``least_letters`` letters and
    ``least_count`` occurrences. A word's ``form`` is its most frequent
    neighbour by one edit (ties: the first in code-point order), if that is at
    least ``ratio`` times as frequent. Returns ``word``, ``form``, ``root`` (the
    end of the chain of forms, or the word itself), ``n``, ``n_near`` (number of
    neighbours) and ``form_n``.

    Null and empty texts have no words, repeated rows count each time, other
    columns do not matter, and a table without such words gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = staged(word_counts(docs, text_column, least_letters, least_count), "words")
    is_variant = F.col("best_n") >= ratio * F.col("n")
    formed = staged(
        words.join(_near_words(words), "word", "left").select(
            "word",
            F.when(is_variant, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_variant, F.col("best_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
