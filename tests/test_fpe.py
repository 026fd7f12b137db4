"""Format-preserving encryption: published FF1 vectors, round trips and domains."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from velado.functions import fpe
from velado.functions.fpe import ff1_decrypt, ff1_encrypt, ff3_decrypt, ff3_encrypt, ff3_tweak
from velado.plans import encryption

# Radix-10 sample vectors of NIST SP 800-38G for FF1 (key hex, tweak hex, plaintext, ciphertext).
FF1_VECTORS = [
    ("2B7E151628AED2A6ABF7158809CF4F3C", "", "0123456789", "2433477484"),
    ("2B7E151628AED2A6ABF7158809CF4F3C", "39383736353433323130", "0123456789", "6124200773"),
    ("2B7E151628AED2A6ABF7158809CF4F3CEF4359D8D580AA4F", "", "0123456789", "2830668132"),
    ("2B7E151628AED2A6ABF7158809CF4F3CEF4359D8D580AA4F7F036D6F04FC6A94", "", "0123456789", "6657667009"),
]

KEY = bytes.fromhex("00112233445566778899AABBCCDDEEFF")


@pytest.mark.parametrize("key,tweak,plain,cipher", FF1_VECTORS)
def test_ff1_published_vectors(spark, key, tweak, plain, cipher):
    k, t = bytes.fromhex(key), bytes.fromhex(tweak)
    df = spark.createDataFrame([(plain,)], "v string")
    row = df.select(ff1_encrypt(F.col("v"), k, t).alias("c")).select("c", ff1_decrypt(F.col("c"), k, t).alias("p")).first()
    assert row["c"] == cipher
    assert row["p"] == plain


VALUES = ["123456", "000000", "999999999", "0123456789012345", "12345678901234567890123456789012", None, "", "12345", "12a456"]


def test_ff1_round_trip_and_domain(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    rows = df.select("v", ff1_encrypt(F.col("v"), KEY, b"crm").alias("c")).select(
        "v", "c", ff1_decrypt(F.col("c"), KEY, b"crm").alias("p")
    ).collect()
    for r in rows:
        v = r["v"]
        if v is None or not v.isdigit() or not 6 <= len(v) <= 36:
            assert r["c"] is None
            continue
        assert len(r["c"]) == len(v) and r["c"].isdigit()
        assert r["p"] == v


@pytest.mark.parametrize("alphabet", [fpe.DIGITS, fpe.RUT_ALPHABET])
def test_ff1_encrypts_every_length_with_one_aes_call_a_round(spark, alphabet):
    values = [alphabet[end] * n for n in range(5, 38) for end in (0, -1)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    sealed = df.select("v", ff1_encrypt(F.col("v"), KEY, b"crm", alphabet).alias("c"))
    assert sealed._jdf.queryExecution().optimizedPlan().toString().count("aesEncrypt") == 1
    rows = sealed.select("v", "c", ff1_decrypt(F.col("c"), KEY, b"crm", alphabet).alias("p")).collect()
    for v, c, p in rows:
        if 6 <= len(v) <= 36:
            assert p == v and c != v and len(c) == len(v) and set(c) <= set(alphabet)
        else:
            assert c is None and p is None


def test_ff3_round_trip_and_tweak_separation(spark):
    halves_a, halves_b = ff3_tweak("bank"), ff3_tweak("survey")
    df = spark.createDataFrame([(v,) for v in VALUES], "v string")
    rows = df.select(
        "v",
        ff3_encrypt(F.col("v"), KEY, halves_a).alias("a"),
        ff3_encrypt(F.col("v"), KEY, halves_b).alias("b"),
    ).select("v", "a", "b", ff3_decrypt(F.col("a"), KEY, halves_a).alias("p")).collect()
    encrypted = [r for r in rows if r["a"] is not None]
    assert {r["v"] for r in encrypted} == {v for v in VALUES if v and v.isdigit() and len(v) >= 6}
    for r in encrypted:
        assert r["p"] == r["v"]
        assert len(r["a"]) == len(r["v"]) and r["a"].isdigit()
    assert sum(r["a"] != r["b"] for r in encrypted) == len(encrypted)


def test_ff3_published_sample(spark):
    key, halves = bytes.fromhex("2DE79D232DF5585D68CE47882AE256D6"), ff3_tweak(bytes.fromhex("CBD09280979564"))
    df = spark.createDataFrame([("3992520240",)], "v string")
    sealed = df.select(ff3_encrypt(F.col("v"), key, halves).alias("c"))
    assert tuple(sealed.select("c", ff3_decrypt(F.col("c"), key, halves)).first()) == ("8901801106", "3992520240")


def test_ff1_is_a_permutation_of_a_small_domain(spark):
    values = spark.range(0, 20000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("v"))
    enc = values.select(ff1_encrypt(F.col("v"), KEY, b"").alias("c"))
    assert enc.distinct().count() == 20000


def test_ff1_published_sample_of_radix_36(spark):
    key, tweak = bytes.fromhex("2B7E151628AED2A6ABF7158809CF4F3C"), bytes.fromhex("3737373770717273373737")
    alphabet = "0123456789abcdefghijklmnopqrstuvwxyz"
    df = spark.createDataFrame([("0123456789abcdefghi",)], "v string")
    sealed = df.select("v", fpe.ff1_encrypt(F.col("v"), key, tweak, alphabet).alias("c"))
    row = sealed.select("v", "c", fpe.ff1_decrypt(F.col("c"), key, tweak, alphabet).alias("p")).first()
    assert (row.c, row.p) == ("a9tv40mll9kdu509eum", row.v)


def test_ruts_keep_their_separators_and_decrypt(spark):
    # Made-up numbers.
    values = ["12.345.678-k", "12345678K", "1-9", "", None, "12.345.678-x", "12345678-5\n", " 7.654.321-0 ", "9" * 36, "9" * 37]
    df = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "id int, v string")
    key = bytes(range(16))
    sealed = df.select("id", "v", fpe.encrypt_rut(F.col("v"), key, b"x").alias("c"))
    rows = sealed.select("id", "v", "c", fpe.decrypt_rut(F.col("c"), key, b"x").alias("p")).orderBy("id").collect()
    encrypted = {0, 1, 7, 8}
    assert [r.p for r in rows] == [v.upper() if n in encrypted else v if not v else None for n, v in enumerate(values)]
    assert all(rows[n].c != values[n] for n in encrypted)
    assert rows[0].c[2] == rows[0].c[6] == "." and rows[0].c[10] == "-"
    assert rows[0].c.replace(".", "").replace("-", "") == rows[1].c


# Made-up numbers on both sides of the length from which halves need decimals, and separators in odd places.
SEALED_RUTS = {
    "KKKKKKKKKKKKKKKK": "7K025K4888227020",
    "KKKKKKKKKKKKKKKKK": "09804292KK0K13992",
    "111111111111111111": "843445690253663159",
    "1111111111111111111": "2706312606529468026",
    "--1.2 345.678-k  ": "--8.3 896.775-4  ",
    "-123456": "-K59891",
    "123456-": "K59891-",
}


def test_ciphertexts_stay_the_same(spark):
    df = spark.createDataFrame([(v,) for v in SEALED_RUTS], "v string")
    sealed = df.select("v", fpe.encrypt_rut(F.col("v"), KEY, b"crm").alias("c"))
    assert {r.v: r.c for r in sealed.collect()} == SEALED_RUTS
    # Separators go back one by one, without a look at every character.
    assert "array_join" not in sealed._jdf.queryExecution().optimizedPlan().toString()


def test_customers_keep_their_rows_and_ruts_can_be_recovered(spark, data_root):
    for scale in ("sf0.001", "odd"):
        source = spark.read.parquet(str(data_root / scale / "account_holders.parquet"))
        protected = encryption.anonymize_reversible_policy(spark, str(data_root / scale))
        assert protected.columns == source.columns
        back = protected.select(fpe.decrypt_rut(F.col("rut_cliente"), encryption.DEMO_AES_KEY, b"encuestas").alias("v"))

        def plain(v):
            kept = (v or "").upper().translate(str.maketrans("", "", " .-"))
            return v and (v.upper() if 6 <= len(kept) <= 36 and set(kept) <= set("0123456789K") else None)

        assert Counter(r.v for r in back.collect()) == Counter(plain(r.rut_cliente) for r in source.collect())
        emails = Counter(
            r.email and hashlib.sha256(f"{r.email}fixture-keyglobal_default".encode()).hexdigest() for r in source.collect()
        )
        assert Counter(r.email for r in protected.collect()) == emails
