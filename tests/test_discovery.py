"""Proposed protection rules against a plain Python search of the same tables."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from velado.operators import detect
from velado.operators.discover import EmptyTableError, policy_detectors, propose_rules
from velado.plans import discovery
from velado.policy import Policy, PolicyError, Recognizer

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "CHILEAN_RUT": r"\b\d{1,8}-[\dkK]\b",
    "CL_CUENTA_RUT": r"\b\d{7,8}\d[\dkK]\b",
    "EMAIL_ADDRESS": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "CREDIT_CARD": r"\b\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}\b",
    "IP_ADDRESS": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d.])",
}


def _luhn(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(digits)) % 10 == 0


def _text(value) -> str:
    if isinstance(value, datetime):
        whole = value.strftime("%Y-%m-%d %H:%M:%S")
        return whole + (f".{value.microsecond:06d}".rstrip("0") if value.microsecond else "")
    return format(value, "f") if isinstance(value, Decimal) else str(value)


def _expected(rows: dict[str, list], least_ratio: float) -> dict[str, tuple[str, int, float]]:
    best = {}
    for column, values in rows.items():
        cells = [t for t in (_text(v) for v in values if v is not None) if len(t) >= 3]
        found: dict[str, list[int]] = defaultdict(list)
        for entity, pattern in PATTERNS.items():
            for cell in cells:
                hits = [m for m in re.findall(pattern, cell, re.ASCII) if entity != "CREDIT_CARD" or _luhn(m)]
                if hits:
                    found[entity].append(len(hits))
        kept = [(-sum(h), e, len(h) / len(cells)) for e, h in found.items() if len(h) / len(cells) >= least_ratio]
        if kept:
            hits, entity, ratio = min(kept)
            best[column] = (entity, -hits, round(ratio, 9))
    return best


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_from_recognizers_equal_a_plain_search(spark, data_root, scale):
    rows = discovery.discover_policy_recognizers(spark, str(data_root / scale)).collect()
    expected = _expected(pq.read_table(data_root / scale / "account_movements.parquet").to_pydict(), 0.1)
    assert {r.column_name: (r.entity, r.hits, round(r.ratio, 9)) for r in rows} == expected
    assert expected
    for r in rows:
        shaped = "RUT" in r.entity or "ID" in r.entity or r.entity == "CREDIT_CARD"
        assert r.recognizer == r.entity.lower()
        assert r.anonymization == ("fpe_preservation" if shaped else "hash_sha256")
        assert r.domain_tweak == (f"auto_{r.column_name.lower()}_tweak" if shaped else None)


def test_rare_findings_and_overrides(spark):
    # Made-up values; the card number is a well-known test number.
    rows = [("4111 1111 1111 1111", "a@b.cl" if n == 0 else "none", None) for n in range(20)]
    df = spark.createDataFrame(rows, "card string, note string, empty string")
    detectors = [detect.email(), detect.credit_card()]
    plain = {r.column_name: r.anonymization for r in propose_rules(df, detectors).collect()}
    assert plain == {"card": "hash_sha256", "note": "hash_sha256"}
    common = propose_rules(df, detectors, min_ratio=0.1, shape_entities=["CREDIT_CARD"]).collect()
    assert [(r.column_name, r.anonymization, r.domain_tweak, r.ratio) for r in common] == [
        ("card", "fpe_preservation", "auto_card_tweak", 1.0)
    ]
    with pytest.raises(EmptyTableError):
        propose_rules(df.limit(0), detectors)


@pytest.mark.parametrize("recognizer", [Recognizer("x"), Recognizer("x", pattern="a", score=1.5), Recognizer("x", "other", "a")])
def test_faulty_recognizers_are_refused(recognizer):
    with pytest.raises(PolicyError):
        policy_detectors(Policy(recognizers=(recognizer,)))


def test_texts_without_the_needed_part_are_not_searched(spark):
    texts = ["a@b.cl", "none", "", None, "x 12-k a@b.cl, c@d.cl"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "id int, text string")
    found = detect.find_all(df, "text", [detect.email(), detect.rut()], keep=["id"])
    assert sorted((r.id, r.start, r.match) for r in found.collect()) == [
        (0, 0, "a@b.cl"), (4, 2, "12-k"), (4, 7, "a@b.cl"), (4, 15, "c@d.cl"),
    ]
