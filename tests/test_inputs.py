"""Unusual columns, values and settings: dotted names, final line feeds, refusals, sampling and attributes."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from statistics import median

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import duck
from velado.functions.fpe import ff1_encrypt
from velado.operators.protect import apply_policy
from velado.plans import discovery, protection
from velado.policy import Method, Policy, PolicyError, Recognizer, Rule
from velado.sources.scratch import checkpoint_root

KEY = bytes(range(16))


def _policy(method: Method, column: str, entity: str = "email") -> Policy:
    return Policy((method,), (), (Rule(column, entity, method.name, "d"),))


def test_policy_on_a_column_with_a_dot(spark):
    df = spark.createDataFrame([("x",)], "`a.b` string")
    out = apply_policy(df, _policy(Method("hash", "SHA-256"), "a.b"), b"k")
    assert out.columns == ["a.b"] and len(out.first()[0]) == 64


def test_encryption_refuses_values_outside_its_domain(spark):
    df = spark.createDataFrame([("1234567",), ("",), (None,)], "v string")
    policy = _policy(Method("fpe", "FF1"), "v")
    out = [r.v for r in apply_policy(df, policy, b"k", "declared", KEY).collect()]
    assert re.fullmatch(r"\d{7}", out[0]) and out[1:] == ["", None]
    with pytest.raises(PySparkException, match="cannot encrypt"):
        apply_policy(df.union(spark.createDataFrame([("1234567-K",)], "v string")), policy, b"k", "declared", KEY).collect()


def test_digits_with_a_line_feed_are_not_encrypted(spark):
    df = spark.createDataFrame([("1234567\n",)], "v string")
    assert df.select(ff1_encrypt(F.col("v"), KEY, b"")).first()[0] is None


def test_policies_that_make_no_sense_are_refused():
    with pytest.raises((PolicyError, ValueError)):
        Policy((), (), (Rule("a", "rut", "missing", "d"),)).validate()
    with pytest.raises((PolicyError, ValueError)):
        Policy((), (Recognizer("R", "X", "", 0.5),), ()).validate()
    with pytest.raises((PolicyError, ValueError)):
        Policy((), (Recognizer("R", "X", "a+", 1.5),), ()).validate()


def test_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_attribute_profile_counts_every_filled_cell(spark, sf0001):
    got = {r.attribute: r.cells for r in discovery.eav_discover_attributes(spark, sf0001).collect()}
    rows = duck(sf0001, ["attr_values"]).execute("SELECT attr_name, value FROM attr_values WHERE value IS NOT NULL").fetchall()
    want = Counter(name.upper().strip() for name, _ in rows)
    assert got and all(want[name] == cells for name, cells in got.items())


def test_sampled_ratios_keep_their_error(spark, sf001):
    got = {r.column_name: r.ratio for r in discovery.sampled_pii_ratio_estimate(spark, sf001).collect()}
    pattern = re.compile(r"\b\d{1,8}-[\dkK]\b|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", re.ASCII)
    table = spark.read.parquet(f"{sf001}/account_holders.parquet")
    for column in ("rut_cliente", "email", "cuenta", "nombre"):
        cells = [r[0] for r in table.select(column).collect() if r[0] is not None and len(r[0]) >= 3]
        exact = sum(bool(pattern.search(c)) for c in cells) / len(cells)
        assert abs(got[column] - exact) <= max(0.05 * exact, 0.005), column


def test_skew_report_counts_both_sides(spark, sf0001):
    got = protection.token_join_skew_report(spark, sf0001).collect()
    sides = []
    for name in ("account_movements", "account_holders"):
        rows = duck(sf0001, [name]).execute(f"SELECT holder_id FROM {name}").fetchall()
        sides.append(Counter(None if k is None else hashlib.sha256(f"{k}fixture-keybanco".encode()).hexdigest() for (k,) in rows))
    limits = [5 * median(n for k, n in side.items() if k is not None) for side in sides]
    want = {
        k: (sides[0][k], sides[1][k], 0 if k is None else sides[0][k] * sides[1][k], any(s[k] > x for s, x in zip(sides, limits)))
        for k in sides[0].keys() | sides[1].keys()
    }
    assert {r.holder_token: tuple(r)[1:] for r in got} == want and len(got) == len(want)
