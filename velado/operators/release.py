"""Release tables without singling anybody out, and report what was held back."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.sources.scratch import scratch_dir

log = logging.getLogger(__name__)


def one_row_per_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key`` and ``columns`` with copies of a row counted once; of rows that differ under one key the smallest stays."""
    rows = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*columns)).alias("_row"))
    return rows.select(key, *(F.col(f"_row.{c}").alias(c) for c in columns))


def report_counts(spark: SparkSession, name: str, counts: dict[str, int]) -> None:
    """Log the counts and write them as a one-row table to a new folder of the checkpoint area."""
    log.info("%s: %s", name, ", ".join(f"{n} {what}" for what, n in counts.items()))
    values = [F.lit(n).cast("bigint").alias(what) for what, n in counts.items()]
    spark.range(1, numPartitions=1).select(*values).write.parquet(scratch_dir(spark, f"{name}-report"))


def join_same_values(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join tables on ``columns``, where null equals null. ``columns`` are kept once."""
    renamed = right.withColumnsRenamed({c: f"_same_{c}" for c in columns})
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_same_{c}")) for c in columns))
    return left.join(renamed, same).drop(*(f"_same_{c}" for c in columns))


def hold_back_small_groups(people: DataFrame, traits: Sequence[str], least: int) -> tuple[DataFrame, dict[str, int]]:
    """People whose ``traits`` are shared by at least ``least`` people, with ``group_size``; and how many were held back.

    ``people`` has one row per person. A missing trait is a value of its own.
    Groups are counted before they meet their people again, so that a group of
    any size costs one row."""
    groups = people.groupBy(*traits).agg(F.count("*").alias("group_size"))
    large = F.col("group_size") >= least
    total = F.coalesce(F.sum("group_size"), F.lit(0))
    counts = groups.agg(total.alias("all"), F.coalesce(F.sum(F.when(large, F.col("group_size"))), F.lit(0)).alias("released")).first()
    released = join_same_values(people, groups.where(large), traits)
    return released, {"released": counts["released"], "held_back": counts["all"] - counts["released"]}


def group_risks(people: DataFrame, traits: Sequence[str], least: int) -> DataFrame:
    """How many people every combination of ``traits`` singles out; ``people`` has one row per person.

    People who agree in all traits of a combination form a group; a missing trait
    is a value of its own. One row per combination: ``traits`` (names joined by
    ``+``), ``groups``, ``smallest_group``, ``unique_people`` (alone in their
    group), ``risky_people`` (in groups of fewer than ``least``) and
    ``risky_share``. People who agree in all traits are counted first, so that
    only one row for each of these is dealt to the combinations."""
    alike = people.groupBy(*traits).agg(F.count("*").alias("n"))
    groups = alike.cube(*traits).agg(F.sum("n").alias("size"), F.grouping_id().alias("left_out"))

    def people_in(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("size"))), F.lit(0))

    own = [F.when(F.col("left_out").bitwiseAND(1 << n) == 0, F.lit(t)) for n, t in enumerate(reversed(traits))]
    found = groups.groupBy("left_out").agg(
        F.count("*").alias("groups"),
        F.min("size").alias("smallest_group"),
        people_in(F.col("size") == 1).alias("unique_people"),
        people_in(F.col("size") < least).alias("risky_people"),
        F.sum("size").alias("people"),
    )
    return found.where(F.col("left_out") < (1 << len(traits)) - 1).select(
        F.concat_ws("+", *reversed(own)).alias("traits"),
        "groups",
        "smallest_group",
        "unique_people",
        "risky_people",
        (F.col("risky_people") / F.col("people")).alias("risky_share"),
    )
