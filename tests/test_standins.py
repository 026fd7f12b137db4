"""Dictionary terms that stand for each other, and back."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from velado.operators import standins
from velado.operators.standins import replace_terms, restore_terms, stand_ins
from velado.plans import tokens


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dictionary_tokens(spark, data_root, folder):
    places = pd.read_parquet(data_root / folder / "place_lexicon.parquet")
    terms = set(places.loc[places.entity == "LOCATION", "term"])
    holders = pd.read_parquet(data_root / folder / "account_holders.parquet").astype(object)
    communes = [None if pd.isna(c) else c for c in holders["comuna"]]
    found = tokens.dictionary_tokens(spark, str(data_root / folder)).collect()
    restored = [(int(i), c if c in terms else None) for i, c in zip(holders["holder_id"], communes)]
    assert Counter((r.holder_id, r.comuna_restored) for r in found) == Counter(restored)
    assert {r.comuna_token for r in found} - {None} <= terms
    pairs = {(r.comuna_restored, r.comuna_token) for r in found}
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


@pytest.mark.parametrize("portion_terms", [100_000, 60])
def test_one_to_one_and_back(spark, monkeypatch, portion_terms):
    monkeypatch.setattr(standins, "PORTION_TERMS", portion_terms)
    terms = [f"Lugar {i}" for i in range(400)] + ["ÑUÑOA", "Ñuñoa"]
    dictionary = spark.createDataFrame([(t,) for t in [*terms, *terms[:9], None, ""]], "name string")
    pairs = {r.term: r.stand_in for r in stand_ins(dictionary, "name", "key", "a").collect()}
    assert pairs.keys() == set(pairs.values()) == set(terms)
    assert sum(t == s for t, s in pairs.items()) < 10
    again = {r.term: r.stand_in for r in stand_ins(dictionary.orderBy(dictionary.name.desc()).distinct(), "name", "key", "a").collect()}
    assert again == pairs
    for key, domain in (("other", "a"), ("key", "b")):
        others = {r.term: r.stand_in for r in stand_ins(dictionary, "name", key, domain).collect()}
        assert sum(others[t] == pairs[t] for t in terms) < 30

    df = spark.createDataFrame([(t, 1) for t in ["Ñuñoa", "elsewhere", "", None, "Ñuñoa"]], "place string, term int")
    table = stand_ins(dictionary, "name", "key", "a")
    hidden = replace_terms(df, "place", table, "token")
    back = restore_terms(hidden, "token", table, "plain").select("place", "term", "token", "plain").collect()
    assert Counter(tuple(r) for r in back) == Counter([("Ñuñoa", 1, pairs["Ñuñoa"], "Ñuñoa")] * 2 + [(p, 1, None, None) for p in ("elsewhere", "", None)])


def test_small_dictionaries(spark):
    dictionary = spark.createDataFrame([("one",)], "name string")
    assert [tuple(r) for r in stand_ins(dictionary, "name", "key", "a").collect()] == [("one", "one")]
    assert stand_ins(dictionary.limit(0), "name", "key", "a").collect() == []
