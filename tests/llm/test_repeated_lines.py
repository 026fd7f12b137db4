"""Shared lines against a brute-force count, on small and odd rows."""

from __future__ import annotations

import random

import pytest

from velado.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\x0b\f\r"
SCHEMA = "doc_id bigint, text string, id string, last string, key string"


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def _expected(rows: list[tuple[int | None, str | None]], least_length: int, least_documents: int) -> list[tuple]:
    holders: dict[str, set[int]] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders.setdefault(_key(line), set()).add(doc)
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x
            for x in lines
            if doc is None
            or len(_key(x)) < least_length
            or len(holders[_key(x)]) < least_documents
            or doc == max(holders[_key(x)])
        ]
        found.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=str)


def _result(spark, rows, **options) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA).repartition(3)
    found = drop_repeated_lines(docs, **options).select("doc.doc_id", "n_lines", "n_dropped", "kept")
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize("least_length, least_documents", [(1, 2), (6, 3), (9, 5)])
def test_equals_brute_force(spark, least_length, least_documents):
    pick = random.Random(3)
    lines = ["".join(pick.choices("abÉé .", k=pick.randint(0, 12))) for _ in range(30)]
    forms = [str.upper, str.lower, lambda x: f"\t {x}\r", lambda x: x]
    texts = ["\n".join(pick.choice(forms)(pick.choice(lines)) for _ in range(pick.randint(1, 9))) for _ in range(60)]
    rows = [*enumerate(texts), (60, None), (61, ""), (62, "\n\n"), (63, "\n".join(lines * 200)), (None, texts[0]), (None, None)]
    rows += [(5, texts[5]), (5, texts[6]), (7, texts[7])]  # repeated rows, and an id with two texts
    options = {"least_length": least_length, "least_documents": least_documents}
    assert _result(spark, rows, **options) == _expected(rows, least_length, least_documents)


def test_a_line_in_most_documents_is_joined_apart(spark):
    common, rare = "the same notice stands in every document", "a notice of a few documents and no others"
    rows = [(i, f"{common}\nown {i}" + (f"\n{rare}" if i % 500 == 0 else "")) for i in range(3000)]
    assert _result(spark, rows) == _expected(rows, 40, 5)


def test_empty_table(spark):
    assert _result(spark, []) == []
