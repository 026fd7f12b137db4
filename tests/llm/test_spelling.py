"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from velado.llm import spelling
from velado.llm.spelling import LetterTrie, one_edit, spelling_variants


def _near(a: str, b: str) -> bool:
    """Whether one edit of ``a`` over its letters and those of ``b`` gives ``b``."""
    cuts = range(len(a) + 1)
    edits = {a[:i] + a[i + 1 :] for i in cuts} | {a[:i] + c + a[i + k :] for i in cuts for k in (0, 1) for c in set(b)}
    return a != b and b in edits


def _expected(texts: list[str | None], least_letters: int, least_count: int, ratio: int) -> list[tuple]:
    lowered = ["".join(c.lower() if c.isascii() else c for c in t or "") for t in texts]
    n = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t))
    n = {w: k for w, k in n.items() if len(w) >= least_letters and k >= least_count}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and _near(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), k, len(near[w]), n.get(form.get(w))) for w, k in n.items())


def _texts() -> list[str | None]:
    """Invented words, each with misspelt forms of falling frequency."""
    pick = random.Random(11)
    texts: list[str | None] = [None, "", "é" * 3000, "1 2 3", "Ñandú× ñandú×"]
    for _ in range(25):
        word, times = "".join(pick.choices("aeostéñq", k=pick.randint(3, 9))), 160
        while times:
            texts.append(f"{word}, {word.upper() if word.isascii() else word}. " * (times // 2))
            at, letter = pick.randrange(len(word)), pick.choice("aeté")
            word = word[:at] + pick.choice(["", letter, letter + word[at]]) + word[at + 1 :]
            times //= pick.choice([3, 6])
    long = "".join(pick.choices("abcdefgh", k=90))
    return texts + [f"{long} " * 40, f"{long[:50]}{long[51:]} " * 4, f"{long[:50]}z{long[51:]} " * 2]


@pytest.mark.parametrize("branch_words", [50_000, 5])
def test_equals_comparison_of_all_words(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    texts = _texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    found = spelling_variants(docs, least_letters=3, least_count=2, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = _expected(texts, 3, 2, 3)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == expected
    assert any(r[1] and r[1] != r[2] for r in expected)


def test_the_trie_meets_each_pair_once():
    pick = random.Random(12)
    words = sorted({"".join(pick.choices("aeiox", k=pick.randint(1, 5))).encode() for _ in range(600)})
    found = [tuple(sorted((int(a), int(b)))) for left, right in LetterTrie(words, len(words)).neighbours() for a, b in zip(left, right)]
    expected = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and _near(a.decode(), b.decode())]
    assert sorted(found) == expected
    assert all(one_edit(words[i], words[j]) for i, j in expected)


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short words only",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []
