"""Detectors and redaction: spans against a brute-force scan, validators by hand."""

from __future__ import annotations

import regex
import pytest
from pyspark.sql import functions as F

from velado.operators import detect as D
from velado.operators.redact import redact_text, redact_whole_cell

# Made-up notes for the test: the identifiers, addresses and numbers are invented.
TEXTS = [
    "Cliente 12.345.678-5 pidió cambio, correo ana.perez@example.com 🙂 y placa BBCL-12",
    "rut 7654321-k, cuenta 123456785, patente AB1234, ip 10.0.0.1 y 256.1.1.1",
    "sin datos",
    "",
    None,
    "dos ruts 11111111-1 y 22.222.222-2; mail x@y.cl, otro: JUAN@EXAMPLE.ORG",
    "ñandú 9.876.543-3 con acento, 🙂🙂 198.51.100.7",
]

PLAIN = [D.rut(), D.rut_free_text(), D.vehicle_plate(), D.bank_account(), D.email(), D.ip_address()]


def _brute(text, det):
    if text is None:
        return []
    return [
        (det.entity, m.start(), m.end(), det.score, m.group(0))
        for m in regex.finditer(det.pattern, text)
        if m.end() > m.start()
    ]


@pytest.mark.parametrize("det", PLAIN, ids=lambda d: d.pattern[:24])
def test_spans_match_brute_force(spark, det):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id bigint, t string")
    got = sorted(
        (r["id"], r["entity"], r["start"], r["end"], r["score"], r["match"])
        for r in D.find_all(df, "t", [det], keep=["id"]).collect()
    )
    want = sorted((i, *f) for i, t in enumerate(TEXTS) for f in _brute(t, det))
    assert got == want
    for i, _, s, e, _, m in got:
        assert TEXTS[i][s:e] == m


def _matches(spark, det, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return sorted(r["match"] for r in D.find_all(df, "t", [det]).collect())


def test_credit_card_needs_luhn(spark):
    assert _matches(spark, D.credit_card(), ["pago 4111 1111 1111 1111 ok", "mal 4111 1111 1111 1112"]) == ["4111 1111 1111 1111"]


def test_dates_must_exist(spark):
    assert _matches(spark, D.date_time(), ["nació 1990-02-28", "nunca 1990-02-30", "el 31/12/1999"]) == ["1990-02-28", "31/12/1999"]


def test_ipv4_octets(spark):
    assert _matches(spark, D.ip_address(), ["a 10.0.0.1 b 256.1.1.1 c 1.2.3.4.5"]) == ["10.0.0.1"]


def test_same_entity_on_same_span_counts_once(spark):
    df = spark.createDataFrame([("id 12.345.678-5",)], "t string")
    rows = D.find_all(df, "t", [D.rut_free_text(), D.rut_free_text().with_score(0.5)]).collect()
    assert [(r["start"], r["end"], r["score"]) for r in rows] == [(3, 15, 0.85)]


def test_redaction_replaces_spans_and_keeps_rest(spark):
    dets = [D.rut_free_text(), D.email(), D.bank_account()]
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(redact_text(F.col("t"), dets)).collect()]
    assert got[0] == "Cliente <CHILEAN_RUT> pidió cambio, correo <EMAIL_ADDRESS> 🙂 y placa BBCL-12"
    assert got[2] == "sin datos" and got[3] == "" and got[4] is None
    assert "ana.perez" not in " ".join(g for g in got if g)
    whole = [r[0] for r in df.select(redact_whole_cell(F.col("t"), dets)).collect()]
    assert whole[0] == "<REDACTED>" and whole[2] == "sin datos" and whole[4] is None


def test_dictionary_terms_match_folded_word_runs(spark):
    from velado.operators.lexicon import find_terms

    # A made-up lexicon and notes; terms repeat across languages and cases.
    lexicon = spark.createDataFrame(
        [("Santiago", "LOCATION", "es"), ("santiago", "LOCATION", "en"), ("Banco de Chile", "ORGANIZATION", "es"), ("Ñuñoa", "LOCATION", "es")],
        "term string, entity string, lang string",
    )
    notes = spark.createDataFrame(
        [(1, "Visitó SANTIAGO y el banco  de chile."), (2, "vive en ñuñoa 🙂 Santiago"), (3, None), (4, "Santiagoo")],
        "note_id bigint, body string",
    )
    got = sorted(tuple(r) for r in find_terms(notes, "body", lexicon, keep=["note_id"]).collect())
    assert got == [
        (1, "santiago", "LOCATION", 7, 15),
        (2, "santiago", "LOCATION", 16, 24),
        (2, "ñuñoa", "LOCATION", 8, 13),
    ]


def test_word_runs_leave_in_batches_of_limited_size():
    import pyarrow as pa

    from velado.operators.lexicon import word_runs

    # Made-up texts: one of many words between short ones and one without words.
    texts = ["Uno  DOS", " ".join(f"Ñ{i}" for i in range(500)), "", *["a B c"] * 200]
    spans = [[m.span() for m in regex.finditer(r"\S+", t)] for t in texts]
    words = pa.RecordBatch.from_pydict(
        {
            "id": pa.array(range(len(texts))),
            "text": texts,
            "starts": pa.array([[s for s, _ in found] for found in spans], pa.list_(pa.int32())),
            "ends": pa.array([[e for _, e in found] for found in spans], pa.list_(pa.int32())),
        }
    )
    got = []
    for batch in word_runs(iter([words]), max_words=3, batch_runs=60):
        runs = [(r["id"], *run.values()) for r in batch.to_pylist() for run in r["_runs"]]
        assert len(runs) < 120
        got += runs
    assert sorted(got) == sorted(
        (i, text[found[a][0] : found[b][1]].lower(), found[a][0], found[b][1])
        for i, (text, found) in enumerate(zip(texts, spans))
        for a in range(len(found))
        for b in range(a, min(a + 3, len(found)))
    )
