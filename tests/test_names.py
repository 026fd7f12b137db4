"""The trained name detector: held-out scores, the search for the best labels, odd texts."""

from __future__ import annotations

import itertools
import unicodedata

import numpy as np
import pytest

from velado.operators import names
from velado.operators.names import ENTITIES, find_names, train_names


@pytest.fixture(scope="module")
def model(spark, sf001):
    return train_names(spark.read.parquet(f"{sf001}/note_annotations.parquet"), "text_id", "body", "spans")


def test_held_out_scores(model):
    assert set(model.precision) == set(model.recall) == set(ENTITIES)
    assert min(model.precision.values()) > 0.97
    assert min(model.recall.values()) > 0.97


def test_finds_names_that_it_never_saw(spark, model):
    # Names and notes are made up for the test.
    note = "Refund for Zoltria Wexhamu approved on 07/05/1946. Derivado a Quorbex Ltda. en Teor Wuxol."
    rows = [(1, note), (2, unicodedata.normalize("NFD", "Llega carta de Béxa Ñovúri con fecha 1992-03-16.")), (3, None), (4, ""), (5, " \n"), (6, "ok. " * 5000)]
    found = find_names(spark.createDataFrame(rows, "id int, body string"), "body", model, keep=["id"]).collect()
    assert {(r.id, r.entity, unicodedata.normalize("NFC", r.match)) for r in found} == {
        (1, "PERSON", "Zoltria Wexhamu"),
        (1, "ORGANIZATION", "Quorbex Ltda."),
        (1, "LOCATION", "Teor Wuxol"),
        (2, "PERSON", "Béxa Ñovúri"),
    }
    texts = dict(rows)
    assert all(texts[r.id][r.start : r.end] == r.match and r.score == model.precision[r.entity] for r in found)


def test_best_labels_equal_all_sequences():
    draw = np.random.default_rng(1)
    weights = names.new_weights(1)
    weights.features[:] = draw.normal(size=weights.features.shape)
    weights.follow[:] += draw.normal(size=weights.follow.shape)
    lengths = [3, 0, 1, 5, 2, 5]
    bounds = np.cumsum([0, *lengths])
    features = draw.integers(0, len(weights.features), (4, bounds[-1]))
    scores = weights.features[features].sum(axis=0)
    expected = []
    for first, last in itertools.pairwise(bounds):
        ways = itertools.product(range(3), repeat=last - first)
        expected += max(ways, key=lambda w: sum(weights.follow[a, b] + scores[first + i, b] for i, (a, b) in enumerate(zip((0, *w), w))))
    assert names.best_labels(features, bounds, weights).tolist() == expected


def test_slices_of_texts_change_nothing(model, monkeypatch):
    texts = ["Spoke with Arlú Vapayabo of Ñihue Servicios.", None, "", "Arrilo", "Arrilo called.", "x" * 500]
    whole = names.label_texts(texts, model.weights.value, ENTITIES)
    monkeypatch.setattr(names, "CHARACTERS_AT_ONCE", 10)
    assert names.label_texts(texts, model.weights.value, ENTITIES) == whole


def test_without_marked_texts(spark):
    marked = spark.createDataFrame([], "k int, t string, s array<struct<start:int,end:int,entity:string>>")
    model = train_names(marked, "k", "t", "s")
    assert find_names(spark.createDataFrame([("Arlú Vapayabo called.",)], "t string"), "t", model).collect() == []
