"""Shared settings of the bundled jobs.

The bundled jobs run over a folder holding one Parquet file per table (for
example ``account_holders.parquet``). They use a demonstration data key and a
demonstration AES key; production callers pass their own keys to the
operators instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Demonstration data key of the bundled jobs (UTF-8 bytes).
DEMO_KEY = b"fixture-key"
# Demonstration AES-128 key of the bundled format-preserving-encryption jobs.
DEMO_AES_KEY = bytes.fromhex("00112233445566778899AABBCCDDEEFF")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
