"""Keyed hashes and shape tokens: their definition, pass-through and properties."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from velado.functions.tokens import domain_tokens, keyed_hash, salted_hash, shape_token

KEY = b"fixture-key"


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("t")).first()["t"]


# Values made up for the test.
@pytest.mark.parametrize("value", ["rosa.tapia@made-up.example", "Ñandú 🙂", " 7.001.002-3 ", "", None])
def test_keyed_hash_by_definition(spark, value):
    expected = hashlib.sha256(value.encode() + KEY).hexdigest() if value else value
    assert _one(spark, value, lambda c: keyed_hash(c, KEY)) == expected


def test_salted_hash_equals_plain_concatenation(spark):
    got = _one(spark, "20111333-4", lambda c: salted_hash(c, KEY, "crm"))
    assert got == hashlib.sha256(b"20111333-4" + KEY + b"crm").hexdigest()
    assert _one(spark, "x", lambda c: salted_hash(c, KEY, "")) == _one(spark, "x", lambda c: keyed_hash(c, KEY))
    salt_null = spark.createDataFrame([("x", None)], "v string, s string")
    assert salt_null.select(salted_hash(F.col("v"), KEY, F.col("s"))).first()[0] == hashlib.sha256(b"x" + KEY).hexdigest()


def _expected_shape(value: str, tweak: str) -> str:
    """The token by definition: each digit or letter takes the next one of what is left of the digest."""
    left = hashlib.sha256(value.encode() + KEY + tweak.encode()).hexdigest()

    def take(found: re.Match) -> str:
        nonlocal left
        kind, spare = (r"[0-9]", "0") if found[0].isdecimal() else (r"[a-f]", "X")
        head = re.search(kind, left)
        left = left[head.end() :] if head else ""
        return head[0].upper() if head else spare

    return re.sub(r"[^\W_]", lambda m: take(m) if m[0].isdecimal() or m[0].isalpha() else m[0], value)


def test_shape_token_matches_brute_force_on_odd_values(spark):
    values = [
        "20.111.333-4", "20111333-K", "---", "", "rosa.tapia@made-up.example", "  0123 ", "Pérez", "Ñ", "é", "a1b2c3d4e5f6" * 6, "١٢٣", "x_y-z", "tab\tnl\n", "123\n", "x" * 3000 + "5",
        "ZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZZ9", "9" * 70 + "a", "😀a1",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.t for r in df.select("v", shape_token(F.col("v"), KEY, "t2").alias("t")).collect()}
    for v in values:
        assert got[v] == _expected_shape(v, "t2"), v
        assert len(got[v]) == len(v)


def test_tokens_deterministic_under_repartition(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("v"))
    a = df.select("v", keyed_hash(F.col("v"), KEY, "d").alias("h"), shape_token(F.col("v"), KEY, "d").alias("s"))
    b = df.repartition(7).select("v", keyed_hash(F.col("v"), KEY, "d").alias("h"), shape_token(F.col("v"), KEY, "d").alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_domains_never_link(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("v"))
    rows = df.select("v", F.inline(domain_tokens(F.col("v"), KEY, ["a", "b", None]))).collect()
    by_domain: dict[str, set[str]] = {}
    for r in rows:
        by_domain.setdefault(r.domain, set()).add(r.token)
    assert by_domain["a"].isdisjoint(by_domain["b"])
    assert by_domain["a"].isdisjoint(by_domain[""])
    assert len(by_domain["a"]) == 500


def test_empty_key_rejected(spark):
    with pytest.raises(ValueError):
        keyed_hash(F.col("v"), b"")
