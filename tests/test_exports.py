"""Exports of encrypted columns: what a recipient reads, and which policies are refused."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from velado.functions.fpe import ff1_encrypt
from velado.operators.export import detokenize_export, protected_export
from velado.policy import Method, Policy, PolicyError, Rule
from velado.sources.files import csv_scan

KEY = bytes(range(16))
POLICY = Policy((Method("account_fpe", "FF1"),), (), (Rule("account", "email", "account_fpe", "bank"),))
# Made-up account numbers; the last three lie outside what can be encrypted.
ACCOUNTS = ["000123456", "9876543210", "9876543210", "12345", "", None]


def _sealed(spark, tweak: bytes = b"bank"):
    df = spark.createDataFrame(list(enumerate(ACCOUNTS)), "id int, account string")
    return df.select("id", ff1_encrypt(F.col("account"), KEY, tweak).alias("account"))


def _read(spark, path):
    return [r.account for r in csv_scan(spark, path, schema="id int, account string").orderBy("id").collect()]


def test_decrypted_export(spark, tmp_path):
    path = str(tmp_path / "plain")
    for _ in range(2):  # the second export replaces the first
        detokenize_export(_sealed(spark), POLICY, KEY, path)
    assert _read(spark, path) == [*ACCOUNTS[:3], None, None, None]


def test_reissued_export(spark, tmp_path):
    path = str(tmp_path / "partner")
    protected_export(_sealed(spark), POLICY, KEY, path, recipient_tweak="partner")
    assert _read(spark, path) == [r.account for r in _sealed(spark, b"partner").orderBy("id").collect()]
    written = "".join(p.read_text() for p in (tmp_path / "partner").glob("*.csv"))
    assert not re.search("000123456|9876543210", written)
    protected_export(_sealed(spark), POLICY, KEY, path)
    assert _read(spark, path) == [r.account for r in _sealed(spark).orderBy("id").collect()]


def test_one_way_rules_are_refused(spark, tmp_path):
    methods = (*POLICY.methods, Method("hash", "SHA-256"))
    policy = Policy(methods, (), (*POLICY.rules, Rule("id", "email", "hash")))
    with pytest.raises(PolicyError, match="one-way"):
        detokenize_export(_sealed(spark), policy, KEY, str(tmp_path / "none"))
    with pytest.raises(PolicyError, match="missing"):
        detokenize_export(_sealed(spark).drop("account"), POLICY, KEY, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
