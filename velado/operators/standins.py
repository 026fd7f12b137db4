"""Reversible tokens from a dictionary: every term stands for another term of it.

Protected data still look real, and whoever has the key, the domain and the
dictionary can turn them back; no pairs are stored. The terms are put in order
twice, by code points and by a keyed hash, and each term is replaced by the one at
its place in the other order. Large dictionaries are dealt into portions by
another keyed hash of the term, and each portion is ordered by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velado.functions.tokens import keyed_hash

#: Terms ordered by one task.
PORTION_TERMS = 100_000


def stand_ins(dictionary: DataFrame, column: str, key: bytes | str, domain: str) -> DataFrame:
    """``term`` and ``stand_in`` for the different terms of ``column``, one to one.

    NULL and ``''`` are no terms. Order and repetition of the rows do not matter."""
    terms = dictionary.select(F.col(column).alias("term")).where("term != ''").distinct()
    portions = terms.count() // PORTION_TERMS + 1
    portion = F.conv(F.substring(keyed_hash(F.col("term"), key, f"{domain}/portion"), 1, 12), 16, 10).cast("bigint") % portions
    terms = terms.select("term", portion.alias("portion"), keyed_hash(F.col("term"), key, domain).alias("hash"))
    by_term, by_hash = (F.row_number().over(Window.partitionBy("portion").orderBy(c)) for c in ("term", "hash"))
    terms = terms.select("term", "portion", by_term.alias("place"), by_hash.alias("other"))
    others = terms.select("portion", F.col("other").alias("place"), F.col("term").alias("stand_in"))
    return terms.select("term", "portion", "place").join(others, ["portion", "place"]).select("term", "stand_in")


def replace_terms(df: DataFrame, column: str, pairs: DataFrame, into: str) -> DataFrame:
    """``df`` with the stand-in of ``column`` as column ``into``; NULL for values outside the dictionary."""
    found = pairs.select(F.col("term").alias("_term"), F.col("stand_in").alias(into))
    return df.join(found, F.col(column) == F.col("_term"), "left").drop("_term")


def restore_terms(df: DataFrame, column: str, pairs: DataFrame, into: str) -> DataFrame:
    """The reverse of :func:`replace_terms`."""
    return replace_terms(df, column, pairs.select(F.col("stand_in").alias("term"), F.col("term").alias("stand_in")), into)
