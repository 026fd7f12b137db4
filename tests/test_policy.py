"""Applying a policy: composition, order, pass-through and refusals."""

from __future__ import annotations

import hashlib

import pytest

from velado.functions.tokens import shape_tokens
from velado.operators.protect import apply_policy
from velado.policy import Method, Policy, PolicyError, Rule

KEY = b"fixture-key"


def h(v, t=""):
    return hashlib.sha256(v.encode() + KEY + t.encode()).hexdigest()


def s(v, t):
    return shape_tokens([v], [h(v, t)])[0]


def _df(spark):
    return spark.createDataFrame(
        [(1, "11.111.111-1", "ana@example.com", "x"), (2, None, "", "y"), (3, "7654321-K", "béa@example.cl", None)],
        "id bigint, rut string, email string, other string",
    )


METHODS = (Method("hash_sha256", "SHA-256"), Method("fpe_preservation", "FF1"), Method("mask_it", "SHA-256"))


def test_compat_rules_compose_in_order(spark):
    policy = Policy(
        methods=METHODS,
        recognizers=(),
        rules=(Rule("rut", "chilean_rut", "fpe_preservation", "crm"), Rule("email", "email", "hash_sha256", "ignored"), Rule("email", "email", "fpe_preservation", "t2")),
    )
    out = apply_policy(_df(spark), policy, KEY).orderBy("id").collect()
    assert [r["id"] for r in out] == [1, 2, 3]
    assert out[0].asDict().keys() == {"id", "rut", "email", "other"}
    assert out[0]["rut"] == s("11.111.111-1", "crm")
    assert out[0]["email"] == s(h("ana@example.com"), "t2")
    assert out[1]["rut"] is None and out[1]["email"] == ""
    assert out[2]["email"] == s(h("béa@example.cl"), "t2")
    assert [r["other"] for r in out] == ["x", "y", None]


def test_declared_hash_is_salted_by_domain(spark):
    policy = Policy(methods=METHODS, recognizers=(), rules=(Rule("email", "email", "hash_sha256", "crm"),))
    out = apply_policy(_df(spark), policy, KEY, mode="declared").orderBy("id").collect()
    assert out[0]["email"] == h("ana@example.com", "crm")


def test_rule_on_missing_column_is_rejected(spark):
    policy = Policy(methods=METHODS, recognizers=(), rules=(Rule("nope", "email", "hash_sha256"),))
    with pytest.raises(PolicyError):
        apply_policy(_df(spark), policy, KEY)


def test_method_that_would_leave_clear_text_is_rejected(spark):
    policy = Policy(methods=METHODS, recognizers=(), rules=(Rule("email", "email", "mask_it"),))
    with pytest.raises(PolicyError):
        apply_policy(_df(spark), policy, KEY)


def test_declared_fpe_without_aes_key_is_rejected(spark):
    policy = Policy(methods=METHODS, recognizers=(), rules=(Rule("rut", "chilean_rut", "fpe_preservation"),))
    with pytest.raises(PolicyError):
        apply_policy(_df(spark), policy, KEY, mode="declared")


def test_shape_walk_keeps_classes_and_length():
    d = h("AB-12.cd", "t")
    out = shape_tokens(["AB-12.cd"], [d])[0]
    assert len(out) == 8 and out[2] == "-" and out[5] == "."
    assert out[3].isdigit() and out[4].isdigit() and out[0] in "ABCDEFX" and out[7] in "ABCDEFX"
    assert shape_tokens(["9" * 70], ["a" * 64])[0] == "0" * 70
    assert shape_tokens(["zz"], ["1" * 64])[0] == "XX"
