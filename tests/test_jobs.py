"""Whole jobs over the bundled tables, compared with DuckDB SQL of the same answer.

Each job runs on the sf0.01 tables and on the odd tables, which hold NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import duck
from velado.plans import protection, tokens

CASES = [
    (tokens.keyed_hash_job, tokens.KEYED_HASH_SQL, ["account_holders"]),
    (tokens.salted_hash_job, tokens.SALTED_HASH_SQL, ["account_holders"]),
    (protection.domain_separation_check, protection.DOMAIN_SEPARATION_SQL, ["account_holders"]),
]


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, base, job, sql, tables):
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, base).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck(base, tables).execute(sql).fetchall())
    assert got == want


def test_segment_revenue_equals_sql_on_plain_keys(spark, base):
    got = {r["c_mktsegment"]: (round(r["revenue"], 2), r["buyers"]) for r in tokens.pseudonymized_segment_revenue(spark, base).collect()}
    rows = duck(base, ["orders", "customer"]).execute(tokens.SEGMENT_REVENUE_SQL).fetchall()
    assert got == {seg: (round(rev, 2), buyers) for seg, rev, buyers in rows}


def test_apply_policy_keeps_rows_and_columns(spark, base):
    df = protection.apply_policy_job(spark, base)
    src = spark.read.parquet(f"{base}/attr_values.parquet")
    assert df.columns == src.columns
    assert df.count() == src.count()


def test_token_join_inflation_equals_brute_force(spark, base):
    import hashlib

    import pyarrow.parquet as pq

    from velado.functions.tokens import shape_tokens

    key = b"fixture-key"

    def shape(v):
        return shape_tokens([v], [hashlib.sha256(v.encode() + key + b"encuestas").hexdigest()])[0] if v else v

    def hashed(v):
        return hashlib.sha256(v.encode() + key).hexdigest()

    movements = pq.read_table(f"{base}/account_movements.parquet", columns=["holder_id"]).column(0).to_pylist()
    holders = pq.read_table(f"{base}/account_holders.parquet", columns=["holder_id"]).column(0).to_pylist()

    def pairs(fn):
        right = Counter(fn(h) for h in holders if h is not None)
        return sum(right[fn(m)] for m in movements if m is not None)

    row = protection.token_join_inflation(spark, base).first()
    assert row["plain_rows"] == pairs(lambda v: v)
    assert row["hash_rows"] == pairs(lambda v: hashed(str(v)))
    assert row["shape_rows"] == pairs(lambda v: shape(str(v)))


def test_redaction_audit_equals_brute_force(spark, base):
    import pyarrow.parquet as pq
    import regex

    from velado.operators import detect as D

    dets = [
        ("CHILEAN_RUT", D.RUT_FREE_TEXT_PATTERN, lambda m: True),
        ("EMAIL_ADDRESS", D.EMAIL_PATTERN, lambda m: True),
        ("PHONE_NUMBER", D.PHONE_PATTERN, lambda m: 8 <= sum(c.isdigit() for c in m) <= 12),
    ]
    notes = pq.read_table(f"{base}/case_notes.parquet", columns=["lang", "body"]).to_pylist()
    want: dict = {}
    for note in notes:
        body = note["body"]
        if body is None:
            continue
        found = {
            (m.start(), m.end(), entity)
            for entity, pattern, ok in dets
            for m in regex.finditer(pattern, body)
            if m.end() > m.start() and ok(m.group(0))
        }
        kept, last_end = [], 0
        for start, end, entity in sorted(found, key=lambda f: (f[0], -(f[1] - f[0]), f[2])):
            if start >= last_end:
                kept.append((entity, end - start))
                last_end = end
        lang = note["lang"].strip().lower() if note["lang"] is not None else None
        for entity in {e for e, _ in kept}:
            spans, notes_n, chars = want.get((lang, entity), (0, 0, 0))
            of = [n for e, n in kept if e == entity]
            want[(lang, entity)] = (spans + len(of), notes_n + 1, chars + sum(of))
    got = {(r["lang"], r["entity"]): (r["spans"], r["notes"], r["chars"]) for r in protection.redaction_audit(spark, base).collect()}
    assert got == want
