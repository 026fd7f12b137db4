"""Records of one person, erasure and the risk of being recognised, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import itertools
import re
import unicodedata
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from velado.operators import erasure
from velado.operators.erasure import erase_persons
from velado.operators.persons import same_person

FOLDERS = ["sf0.01", "odd"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
RUT = re.compile(r"\b\d{1,2}\.?\d{3}\.?\d{3}-?[\dkK]\b", re.ASCII)


def _rows(folder, table: str) -> list[dict]:
    df = pd.read_parquet(folder / f"{table}.parquet").astype(object)
    return df.where(df.notna(), None).to_dict("records")


def _plain_rut(text: str | None) -> str | None:
    bare = re.sub(r"[.\-]", "", (text or "").strip()).upper().lstrip("0")
    return bare if re.fullmatch(r"[0-9]{1,8}[0-9K]", bare) else None


def _date(text: str | None) -> str | None:
    text = (text or "").strip()
    for shape in (r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)", r"(?P<d>\d\d)([/-])(?P<m>\d\d)\2(?P<y>\d{4})", r"(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)"):
        if found := re.fullmatch(shape, text, re.ASCII):
            iso = "{y}-{m}-{d}".format(**found.groupdict())
            return None if pd.isna(pd.to_datetime(iso, errors="coerce")) else iso
    return None


def _groups(links: dict[str, set[int]]) -> dict[int, int]:
    root = {i: i for ids in links.values() for i in ids}
    changed = True
    while changed:
        changed = False
        for ids in links.values():
            low = min(root[i] for i in ids)
            changed |= any(root[i] != low for i in ids)
            root.update(dict.fromkeys(ids, low))
    return root


def test_persons_are_linked_over_chains(spark):
    rows = [(5, "a", None), (4, "a", "x"), (3, None, "x"), (2, None, None), (2, None, None), (9, None, None), (None, "a", "x")]
    records = spark.createDataFrame(rows, "id bigint, a string, b string")
    found = same_person(records, "id", [F.col("a"), F.col("b")])
    assert sorted(map(tuple, found.collect())) == [(2, 2), (3, 3), (4, 3), (5, 3), (9, 9)]
    assert same_person(records.limit(0), "id", [F.col("a")]).collect() == []


def test_erasure_of_texts(spark):
    # Made up for the test: persons "1" and an address that holds a RUT.
    rows = [("1", "x"), ("2", "12.345.678-5, 12345678-5@a.cl A@b.cl"), ("3", "12345678-5"), (None, None), ("4", "c@d.cl"), ("5", ""), ("6", "12345678-5@a.cl")]
    df = spark.createDataFrame(rows, "person string, text string")
    keys = spark.createDataFrame([("1",)], "key string")
    gone = spark.createDataFrame([("123456785",), ("a@b.cl",)], "identifier string")
    left, changed = erase_persons(df, F.col("person"), keys, gone, text_columns=["text"], replacement="#")
    assert changed == 2 and left.columns == df.columns
    assert set(map(tuple, left.collect())) == {("2", "#, 12345678-5@a.cl #"), ("3", "#"), (None, None), ("4", "c@d.cl"), ("5", ""), ("6", "12345678-5@a.cl")}


def test_erasure_sets_aside_only_rows_with_identifiers(spark, tmp_path, monkeypatch):
    # Made up for the test.
    rows = [("1", "a@b.cl"), ("1", None), ("2", "to a@b.cl"), ("2", "to a@b.cl"), ("2", "c@d.cl"), (None, "none"), ("3", None), ("3", "@ 12")]
    df = spark.createDataFrame(rows, "person string, text string")
    keys = spark.createDataFrame([("1",), ("1",), (None,)], "key string")
    gone = spark.createDataFrame([("a@b.cl",)], "identifier string")
    aside, written = {}, erasure.written
    monkeypatch.setattr(erasure, "written", lambda rows, name: aside.setdefault(name, written(rows, name)))

    counts = Observation()
    left, changed = erase_persons(df, F.col("person"), keys, gone, text_columns=["text"], replacement="#", counts=counts)
    left.write.parquet(str(tmp_path / "left"))
    expected = [("2", "to #"), ("2", "to #"), ("2", "c@d.cl"), (None, "none"), ("3", None), ("3", "@ 12")]
    assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "left")).collect())) == Counter(expected)
    assert (changed, counts.get) == (2, {"kept": 6, "removed": 2})
    assert sorted(r.text for r in aside["erasure-rows"].collect()) == ["c@d.cl", "to a@b.cl", "to a@b.cl"]


@pytest.mark.parametrize("columns", [[], ["text"]])
def test_erasure_of_nothing(spark, tmp_path, columns):
    df, keys = spark.createDataFrame([("1", "x")], "person string, text string"), spark.createDataFrame([], "key string")
    for n, rows in enumerate([df, df.limit(0)]):
        counts = Observation()
        left, changed = erase_persons(rows, F.col("person"), keys, keys.toDF("identifier"), text_columns=columns, counts=counts)
        left.write.parquet(str(tmp_path / str(n)))
        assert (changed, counts.get) == (0, {"kept": 1 - n, "removed": 0})
