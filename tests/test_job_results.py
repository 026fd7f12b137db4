"""Whole results of the bundled jobs against plain Python over the same rows.

The odd tables hold NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velado.operators.discover import dominant_entity
from velado.plans import detection, discovery, files, protection, tokens
from velado.policy import PolicyError
from velado.sources.files import csv_scan, csv_sink, parquet_sink, read_table, write_table

BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PLATE = r"\b([A-Z]{4}-?\d{2}|[A-Z]{2}-?\d{4})\b"


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return str(data_root / request.param)


def _rows(df: DataFrame) -> list[dict]:
    """Rows with timestamps as microseconds, whatever the time zone of this process."""
    times = [c for c, t in df.dtypes if t == "timestamp"]
    return [r.asDict() for r in df.select(*(F.unix_micros(c).alias(c) if c in times else F.col(c) for c in df.columns)).collect()]


def _source(spark, base: str, table: str) -> list[dict]:
    return _rows(spark.read.parquet(f"{base}/{table}.parquet"))


def _same(found: DataFrame, expected: list[dict]) -> None:
    assert not expected or found.columns == list(expected[0])
    assert Counter(tuple(r.values()) for r in _rows(found)) == Counter(tuple(r.values()) for r in expected)


def _changed(rows: list[dict], changes: dict[str, Callable]) -> list[dict]:
    return [{c: changes[c](v) if c in changes else v for c, v in r.items()} for r in rows]


def _hash(text: str | None, salt: str = "") -> str | None:
    return hashlib.sha256(f"{text}fixture-key{salt}".encode()).hexdigest() if text else text


def _shape(text: str | None, salt: str) -> str | None:
    """Each digit or letter takes the next one that is left of the digest."""
    left, token = iter(_hash(text, salt) or ""), []
    for c in text or "":
        if c.isdecimal():
            c = next((d for d in left if d.isdigit()), "0")
        elif c.isalpha():
            c = next((d for d in left if not d.isdigit()), "X").upper()
        token.append(c)
    return text and "".join(token)


def _salary_band(text: str | None) -> tuple[int | None, int | None, str | None]:
    text = re.sub(r"[$\s]", "", text or "")
    text = text.replace(".", "") if re.fullmatch(r"\d{1,3}(\.\d{3})+", text, re.ASCII) else text
    if not re.fullmatch(r"\d+(\.\d+)?", text, re.ASCII):
        return None, None, None
    low = int(text.split(".")[0]) // 500_000 * 500_000
    return low, low + 500_000, f"[{low}, {low + 500_000})"


def test_masked_and_banded_columns(spark, base):
    holders = _source(spark, base, "account_holders")
    _same(protection.mask_column(spark, base), _changed(holders, {"estado_civil": lambda v: v and "***"}))
    bands = [dict(zip(("holder_id", "lo", "hi", "band"), (r["holder_id"], *_salary_band(r["sueldo"])))) for r in holders]
    _same(protection.bucketize(spark, base), bands)


def test_policies(spark, base):
    holders, log = _source(spark, base, "account_holders"), _source(spark, base, "attr_values")
    sample = {"rut_cliente": lambda v: _shape(v, "encuestas"), "email": _hash, "nombre": _hash}
    _same(protection.anonymize_parquet_dataset(spark, base), _changed(holders, sample))
    salts = {"rut_cliente": "encuestas", "email": "global_tweak", "telefono": "global_default"}
    declared = {c: lambda v, salt=salt: _hash(v, salt) for c, salt in salts.items()}
    _same(protection.anonymize_declared_policy(spark, base), _changed(holders, declared))
    composed = {"user_id": _hash, "pk_parenttab": lambda v: _shape(v, "gorsdav_table_tweak"), "value": lambda v: _shape(_hash(v), "t2")}
    _same(protection.apply_policy_job(spark, base), _changed(log, composed))


def test_values_routed_by_attribute(spark, base):
    def routed(row: dict) -> str | None:
        attribute, value = row["attr_name"].strip().upper(), row["value"]
        if attribute in ("RUT", "CUENTA_RUT"):
            return _shape(value, "gorsdav_table_tweak")
        if attribute == "ESTADO_CIVIL":
            return value and "***"
        return _salary_band(value)[2] if attribute == "SUELDO" else _hash(value)

    _same(protection.eav_route_anonymize(spark, base), [{**r, "value": routed(r)} for r in _source(spark, base, "attr_values")])


def test_values_routed_by_content(spark, base):
    def routed(row: dict) -> dict:
        value = row["value"] or ""
        if re.fullmatch(EMAIL, value):
            return {**row, "value": _hash(value), "entity": "EMAIL_ADDRESS"}
        if re.fullmatch(r"\d{1,8}-[\dkK]", value, re.ASCII):
            return {**row, "value": _shape(value, "rut"), "entity": "CHILEAN_RUT"}
        if re.search(PLATE, value, re.ASCII):
            return {**row, "value": _shape(value, "rut"), "entity": "CHILEAN_PLATE"}
        return {**row, "entity": None}

    _same(protection.content_route_anonymize(spark, base), [routed(r) for r in _source(spark, base, "attr_values")])


def test_stored_identifiers(spark, base):
    def luhn(text: str) -> bool:
        digits = [int(c) for c in reversed(re.sub("[ -]", "", text)) if c.isdigit()]
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    def card(text: str) -> bool:
        return bool(re.fullmatch("[0-9]{13,19}", re.sub("[ -]", "", text))) and luhn(text)

    def version(text: str) -> int | None:
        if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text):
            return 4 if max(map(int, text.split("."))) < 256 else None
        return 6 if re.fullmatch("[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}", text) else None

    movements, holders = _source(spark, base, "account_movements"), _source(spark, base, "account_holders")
    for job, rows, key, column, name, test in (
        (detection.detect_credit_card, movements, "movement_id", "tarjeta", "is_card", card),
        (detection.detect_ip_address, movements, "movement_id", "ip_origen", "ip_version", version),
        (detection.detect_rut_exact, holders, "holder_id", "rut_cliente", "is_rut", lambda t: bool(re.fullmatch(r"[0-9]{1,8}-[0-9kK]", t))),
    ):
        _same(job(spark, base), [{key: r[key], column: r[column], name: None if r[column] is None else test(r[column])} for r in rows])


def test_a_line_feed_is_no_part_of_a_rut(spark):
    from velado.operators.detect import matches_whole, rut_exact

    df = spark.createDataFrame([("1-9",), ("1-9\n",), ("\n1-9",), (None,)], "v string")
    assert [r[0] for r in df.select(matches_whole(F.col("v"), rut_exact())).collect()] == [True, False, False, None]


def _is_wallet(text: str) -> bool:
    number = 0
    for c in text:
        number = number * 58 + BASE58.index(c)
    raw = number.to_bytes(64, "big").lstrip(b"\0")
    raw = b"\0" * (len(text) - len(text.lstrip("1"))) + raw
    return len(raw) == 25 and hashlib.sha256(hashlib.sha256(raw[:21]).digest()).digest()[:4] == raw[21:]


def test_wallets(spark, base):
    expected = []
    for note in _source(spark, base, "case_notes"):
        for m in re.finditer(rf"(?<![A-Za-z0-9])[13][{BASE58}]{{24,34}}(?![A-Za-z0-9])", note["body"] or ""):
            if _is_wallet(m[0]):
                row = {"note_id": note["note_id"], "entity": "CRYPTO", "start": m.start(), "end": m.end(), "score": 1.0, "match": m[0]}
                expected.append(row)
    _same(detection.detect_crypto_wallet(spark, base), expected)


def test_canonical_text(spark, base):
    from datetime import datetime, timedelta

    def time(micros: int) -> str:
        return (datetime(1970, 1, 1) + timedelta(microseconds=micros)).strftime("%Y-%m-%d %H:%M:%S.%f").removesuffix(".000000")

    texts = {"holder_id": str, "monto": lambda v: format(v, "f"), "booked_at": time, "glosa": str}
    expected = [
        {"movement_id": r["movement_id"]} | {f"{c}_text": None if r[c] is None else text(r[c]) for c, text in texts.items()}
        for r in _source(spark, base, "account_movements")
    ]
    _same(tokens.canonical_text_job(spark, base), expected)


def test_samples_and_findings(spark, base):
    holders, log = _source(spark, base, "account_holders"), _source(spark, base, "attr_values")
    sample = _rows(discovery.sample_rows(spark, base))
    assert sorted(r["holder_id"] for r in sample) == sorted(r["holder_id"] for r in holders)[:1000]
    assert not Counter(map(str, sample)) - Counter(map(str, holders))
    expected = []
    for row in log:
        for column in ("user_id", "value"):
            cell = row[column] or ""
            for entity, pattern, score in (("CUSTOM_USER", ".*", 0.5), ("CHILEAN_RUT", r"\b\d{1,8}-[\dkK]\b", 0.8)):
                spans = {m.span() for m in re.finditer(pattern, cell, re.ASCII) if m[0]} if len(cell) >= 3 else ()
                expected += [dict(surrogate_id=row["surrogate_id"], column_name=column, entity=entity, start=a, end=b, score=score) for a, b in spans]
    _same(discovery.confident_findings(spark, base), expected)


def test_the_most_frequent_entity_of_each_column(spark, base):
    patterns = {
        "CHILEAN_RUT": r"\b\d{1,8}-[\dkK]\b",
        "EMAIL_ADDRESS": EMAIL,
        "CHILEAN_PLATE": PLATE,
        "CHILEAN_BANK_ACCOUNT": r"\b\d{7,8}\d[\dkK]\b",
    }
    hits = defaultdict(Counter)
    for row in _source(spark, base, "account_holders"):
        for column, value in row.items():
            if column != "alta_ts" and len(str(value)) >= 3 and value is not None:
                hits[column].update({e: len(re.findall(p, str(value), re.ASCII)) for e, p in patterns.items()})
    best = {c: min((-n, e) for e, n in found.items()) for c, found in hits.items()}
    expected = [{"column_name": c, "entity": e, "hits": -n} for c, (n, e) in best.items() if n]
    _same(discovery.dominant_entity(spark, base), expected)
    tied = spark.createDataFrame([(0, "c", "B", 2), (0, "c", "A", 2), (0, "c", "C", 1)], "column_pos int, column_name string, entity string, hits int")
    assert [tuple(r) for r in dominant_entity(tied).collect()] == [(0, "c", "A", 2)]


def test_tables_read_and_written(spark, base, tmp_path):
    _same(files.parquet_scan_job(spark, base), _source(spark, base, "account_movements"))
    _same(files.parquet_sink_job(spark, base), _source(spark, base, "attr_values"))
    _same(files.csv_sink_job(spark, base), _source(spark, base, "case_notes"))
    notes = spark.read.parquet(f"{base}/case_notes.parquet")
    for sink, scan in ((parquet_sink, spark.read.parquet), (csv_sink, lambda p: csv_scan(spark, p, schema=notes.schema, multiline=True))):
        path = str(tmp_path / sink.__name__)
        sink(notes, path)
        sink(notes.limit(3), path)  # what the folder held is replaced
        assert scan(path).count() == 3


def test_csv_types(spark, tmp_path):
    df = spark.createDataFrame([("007", 5, " a;^b\n", ""), ("12", None, None, "x")], "code string, n int, text string, word string")
    path = str(tmp_path / "csv")
    csv_sink(df, path, delimiter=";", quote="^")
    kept = csv_scan(spark, path, ";", "^", infer="lossless", multiline=True)
    assert kept.dtypes == [("code", "string"), ("n", "bigint"), ("text", "string"), ("word", "string")]
    assert Counter(kept.collect()) == Counter(df.collect())
    assert csv_scan(spark, path, ";", "^", multiline=True).dtypes[0] == ("code", "bigint")
    assert {t for _, t in csv_scan(spark, path, ";", "^", infer=None, multiline=True).dtypes} == {"string"}


def test_other_formats_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="orc"):
        read_table(spark, str(tmp_path), "orc")
    with pytest.raises(ValueError, match="json"):
        write_table(spark.range(1), str(tmp_path / "x"), "json")
    assert not (tmp_path / "x").exists() and issubclass(PolicyError, ValueError)
