"""Jobs that encrypt digit columns with format-preserving encryption.

Account numbers stay digit strings of the same length, leading zeros kept, so
downstream systems that validate the format keep working; unlike a shape
token, the ciphertext is one-to-one and can be decrypted with the key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.functions import fpe
from velado.operators.protect import apply_policy
from velado.plans.common import DEMO_AES_KEY, DEMO_KEY, table
from velado.policy import Method, Policy, Rule
from velado.sources.files import parquet_sink
from velado.sources.scratch import scratch_dir

_log = logging.getLogger(__name__)

BANK_TWEAK = b"banco"
PARTNER_TWEAK = "socio"
# A fixed 56-bit FF3-1 tweak of the bundled jobs.
FF3_TWEAK = bytes.fromhex("A1B2C3D4E5F607")

# Account numbers encrypted by FF1 in the bank's domain.
ACCOUNT_POLICY = Policy(
    methods=(Method("account_ff1", "FF1", "banco"),),
    recognizers=(),
    rules=(Rule("cuenta", "chilean_bank_account", "account_ff1", "banco"),),
)


# What the customer policy does besides encrypting national ID numbers.
EMAIL_POLICY = Policy(
    methods=(Method("hash_sha256", "SHA-256"),),
    rules=(Rule("email", "email", "hash_sha256"),),
)
CUSTOMER_TWEAK = b"encuestas"


def anonymize_reversible_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account holders with e-mail addresses hashed and national ID numbers encrypted, so that a key holder can recover them.

    Rows whose number cannot be encrypted lose it, and are written as they were
    to a folder of their own; their number and the folder are logged."""
    holders = table(spark, base_dir, "account_holders")
    rut = fpe.encrypt_rut(F.col("rut_cliente"), DEMO_AES_KEY, CUSTOMER_TWEAK)
    protected = apply_policy(holders.withColumn("rut_cliente", rut), EMAIL_POLICY, DEMO_KEY, mode="declared")
    path, aside = scratch_dir(spark, "protected-holders"), scratch_dir(spark, "holders-set-aside")
    parquet_sink(protected, path)
    parquet_sink(holders.where(~fpe.is_rut_text(F.col("rut_cliente"))), aside)
    refused = spark.read.parquet(aside).count()
    if refused:
        _log.warning("%d rows hold a national ID number that cannot be encrypted; they are in %s", refused, aside)
    return spark.read.schema(protected.schema).parquet(path)


def fpe_encrypt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account numbers of 6 to 36 digits encrypted by FF1; others give NULL."""
    h = table(spark, base_dir, "account_holders").select("holder_id", "cuenta")
    return h.withColumn("cuenta_ff1", fpe.ff1_encrypt(F.col("cuenta"), DEMO_AES_KEY, BANK_TWEAK))


def ff3_encrypt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account numbers of 6 to 56 digits encrypted by FF3-1; others give NULL."""
    h = table(spark, base_dir, "account_holders").select("holder_id", "cuenta")
    halves = fpe.ff3_tweak(FF3_TWEAK)
    return h.withColumn("cuenta_ff3", fpe.ff3_encrypt(F.col("cuenta"), DEMO_AES_KEY, halves))


def fpe_roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encrypt then decrypt every in-domain account number; one row counting
    checked rows, mismatches (must be 0) and ciphertexts equal to plaintexts."""
    h = table(spark, base_dir, "account_holders").select("cuenta")
    h = h.where(fpe.in_domain(F.col("cuenta"), fpe.FF1_MIN, fpe.FF1_MAX))
    enc = h.withColumn("c", fpe.ff1_encrypt(F.col("cuenta"), DEMO_AES_KEY, BANK_TWEAK))
    dec = enc.withColumn("p", fpe.ff1_decrypt(F.col("c"), DEMO_AES_KEY, BANK_TWEAK))
    return dec.agg(
        F.count(F.lit(1)).alias("checked"),
        F.sum((~F.col("p").eqNullSafe(F.col("cuenta"))).cast("long")).alias("mismatches"),
        F.sum((F.col("c") == F.col("cuenta")).cast("long")).alias("same_as_plain"),
    ).select(
        F.col("checked").cast("long"),
        F.coalesce(F.col("mismatches"), F.lit(0)).cast("long").alias("mismatches"),
        F.coalesce(F.col("same_as_plain"), F.lit(0)).cast("long").alias("same_as_plain"),
    )
