"""The stages of the corpus pipeline on odd rows: nulls, repeats, very long texts, empty tables and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "id bigint, doc string, kept boolean, score double, n_removed int, component_id string, label int"
)


def _texts() -> dict[str, str]:
    """Invented texts by what they are for."""
    pick = random.Random(21)
    words = ["".join(pick.choices("bcdfglmnaeiou", k=pick.randint(3, 8))) for _ in range(900)]

    def text(n: int) -> str:
        return " ".join(pick.choices(words, k=n))

    passage = text(60)
    found = {f"plain {n}": text(90) for n in range(60)}
    found |= {f"toxic {n}": f"{text(30)} zlumpfig {text(30)} zlumpfig" for n in range(40)}
    found |= {"passage 1": f"{text(40)} {passage}", "passage 2": f"{text(40)} {passage} {text(40)}", "long": text(60_000)}
    return found | {"near copy": found["plain 0"].replace(" ", "\n", 1) + " end", "item": text(25)}


TEXTS = _texts()
NAMES = [n for n in TEXTS if n != "item"] + ["leak"]
ID = {name: i for i, name in enumerate(NAMES)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, None, int(n.startswith("toxic"))) for n, i in ID.items() if n[:5] in ("toxic", "plain")] + [(None, 1, 1), (5000, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, TEXTS["item"]), (2, None), (3, ""), (None, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    texts = TEXTS | {"leak": f"{TEXTS['plain 1'][:200]} {TEXTS['item']} {TEXTS['plain 2'][:200]}"}
    rows = [(ID[n], texts[n]) for n in NAMES] + [(900, None), (901, ""), (902, " \n\t"), (None, TEXTS["plain 3"]), (None, None)]
    rows += [(ID["plain 4"], TEXTS["plain 4"])]  # a repeated row
    full = [(i, t, None, "x", None if t is None else len(t), 7, None, None, 0.9, None, "c", None) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3).cache()


def _ids(df) -> Counter:
    return Counter(r[0] for r in df.select("doc_id").collect())


def _names(prefix: str) -> set[int]:
    return {i for n, i in ID.items() if n.startswith(prefix)}


def test_toxic_documents_go(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(docs) - _ids(kept) == Counter(_names("toxic"))


def test_one_near_duplicate_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert _ids(docs) - _ids(kept) == Counter([ID["near copy"]])


def test_repeated_passages_are_cut(spark, docs, folder):
    cut = corpus_pipeline.cut_repeats(spark, docs, folder)
    assert cut.columns == docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    later, whole = rows[ID["passage 2"]], TEXTS["passage 2"].split()
    assert later.text.split() == whole[:40] + whole[100:] and later.n_chars == len(later.text)
    assert rows[ID["passage 1"]].text == TEXTS["passage 1"] and rows[ID["long"]].text == TEXTS["long"]
    assert rows[900].text is None and rows[901].text == "" and rows[902].text == " \n\t"
    assert ID["plain 4"] in rows and (later.score, later.id) == (0.9, 7)


def test_leaks_go(spark, docs, folder):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(docs) - _ids(kept) == Counter([ID["leak"]])


def test_every_row_is_encoded(spark, docs, folder):
    encoded = corpus_pipeline.encode_texts(spark, docs, folder)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"] and _ids(encoded) == _ids(docs)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert rows[900].n_tokens == rows[901].n_tokens == 0 and rows[ID["long"]].n_tokens * 4 == len(rows[ID["long"]].ids)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_all_stages_together(spark, docs, folder, tmp_path):
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = _ids(corpus_pipeline.run(spark, str(tmp_path)))
    gone = _names("toxic") | {ID["near copy"], ID["leak"]}
    assert {i for i in _ids(docs) if i not in found} == gone
