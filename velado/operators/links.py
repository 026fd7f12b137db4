"""Check that protected tables still join as the plain ones do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("total_rows", "linked_rows", "unlinked_rows", "null_rows", "holders")


class BrokenLinksError(ValueError):
    """Protected tables link other rows than the plain ones."""


def link_counts(keys: DataFrame, known: DataFrame, token: Column) -> DataFrame:
    """Rows of each table by whether their key is known.

    ``keys`` has ``table_name`` and ``key``, ``known`` has ``key``; both may
    repeat keys. ``token`` gives the token of ``key``. Returns one row per table:
    ``total_rows``, ``linked_rows``, ``unlinked_rows``, ``null_rows``,
    ``holders`` (different keys linked) and ``links``, a sum over the tokens
    linked and their rows, which differs if other rows are linked. Rows are
    counted per key before the join, so that a key of many rows costs one."""
    counted = keys.groupBy("table_name", "key").agg(F.count("*").alias("n"))
    found = counted.join(known.where("key is not null").distinct().withColumn("known", F.lit(True)), "key", "left")

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")

    linked = F.col("known").isNotNull()
    mark = F.xxhash64(token, "n").cast("decimal(38,0)")
    return found.groupBy("table_name").agg(
        F.sum("n").alias("total_rows"),
        rows(linked).alias("linked_rows"),
        rows(~linked & F.col("key").isNotNull()).alias("unlinked_rows"),
        rows(F.col("key").isNull()).alias("null_rows"),
        F.count_if(linked).alias("holders"),
        F.sum(F.when(linked, mark)).alias("links"),
    )


def require_same_links(plain: DataFrame, protected: DataFrame) -> None:
    """Fail unless both results of ``link_counts`` are equal. They have one row per table."""
    before, after = ({r["table_name"]: r.asDict() for r in df.collect()} for df in (plain, protected))
    broken = sorted(t for t in before.keys() | after.keys() if before.get(t) != after.get(t))
    if broken:
        raise BrokenLinksError(f"tokens link other rows than the plain keys in {', '.join(broken)}")
