"""Published, released and mapped tables against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from velado.operators.links import BrokenLinksError, link_counts, require_same_links
from velado.operators.release import hold_back_small_groups

FOLDERS = ["sf0.01", "odd"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
RUT = re.compile(r"\b\d{1,2}\.?\d{3}\.?\d{3}-?[\dkK]\b", re.ASCII)


def _hash(text: str, domain: str = "") -> str:
    return hashlib.sha256(f"{text}fixture-key{domain}".encode()).hexdigest() if text else text


def _rows(folder, table: str) -> list[dict]:
    df = pd.read_parquet(folder / f"{table}.parquet").astype(object)
    return df.where(df.notna(), None).to_dict("records")


def _dates(text: str | None):
    for form, shape in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%d/%m/%Y", r"\d\d/\d\d/\d{4}"), ("%d-%m-%Y", r"\d\d-\d\d-\d{4}"), ("%Y%m%d", r"\d{8}")):
        if re.fullmatch(shape, (text or "").strip(), re.ASCII):
            try:
                return datetime.strptime(text.strip(), form)
            except ValueError:
                return None
    return None


def test_small_groups_are_counted(spark):
    people = spark.createDataFrame([(i, None if i < 3 else "x" if i < 9 else "y", i) for i in range(10)], "id int, a string, other int")
    released, counts = hold_back_small_groups(people, ["a"], least=3)
    assert counts == {"released": 9, "held_back": 1}
    assert released.columns == ["id", "a", "other", "group_size"]
    assert {r.id: r.group_size for r in released.collect()} == {**dict.fromkeys(range(3), 3), **dict.fromkeys(range(3, 9), 6)}
    assert hold_back_small_groups(people.limit(0), ["a"], least=3)[1] == {"released": 0, "held_back": 0}


def _plain_rut(text: str | None) -> str | None:
    bare = re.sub(r"[.\-]", "", (text or "").strip()).upper().lstrip("0")
    return bare if re.fullmatch(r"[0-9]{1,8}[0-9K]", bare) else None


def test_other_links_are_an_error(spark):
    keys = spark.createDataFrame([("t", "1"), ("t", "1"), ("t", "2"), ("t", None), ("u", "3")], "table_name string, key string")
    plain = link_counts(keys, keys.where("key != '2'").select("key"), F.col("key"))
    assert {tuple(r)[:-1] for r in plain.collect()} == {("t", 4, 2, 1, 1, 1), ("u", 1, 1, 0, 0, 1)}
    require_same_links(plain, plain)
    swapped = keys.withColumn("key", F.translate("key", "13", "31"))
    with pytest.raises(BrokenLinksError, match="t, u"):
        require_same_links(plain, link_counts(swapped, swapped.where("key != '2'").select("key"), F.col("key")))
