"""Profiles of personal data across a table: per group and entity, how many
rows hold it and how many findings there are.

Every profile counts matches per row and entity inside one projection, stacks
the per-entity counts into rows and aggregates; Spark's
partial aggregation sums on each partition first, so only one small row per
group and entity per partition crosses the shuffle, however large the table
and however skewed its groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.functions.tokens import keyed_hash
from velado.operators import detect as D
from velado.plans.common import DEMO_KEY, table

# Relative standard deviation of the distinct-count sketch: 1%, well inside a
# 5% error bound, with a few kilobytes of state per group.
DISTINCT_RSD = 0.01


def entity_profile(
    df: DataFrame,
    text_col: str,
    detectors: Sequence[D.Detector],
    group: Sequence[str],
    rows_name: str = "docs",
    total_name: str | None = None,
) -> DataFrame:
    """Per ``group`` and entity with findings: rows holding it (``rows_name``)
    and ``findings``; with ``total_name``, also all rows of the group.

    Detectors of one entity add up their matches."""
    by_entity: dict[str, list[D.Detector]] = {}
    for d in detectors:
        by_entity.setdefault(d.entity, []).append(d)
    counts = []
    for entity, dets in by_entity.items():
        n = sum((D.match_count(F.col(text_col), d) for d in dets), F.lit(0))
        counts.append(F.struct(F.lit(entity).alias("entity"), n.cast("long").alias("n")))
    stacked = df.select(*group, F.inline(F.array(*counts)))
    # Every row yields one row per entity, so the group's row count per entity
    # is the group's total: one aggregation gives all three figures.
    aggs = [
        F.count_if(F.col("n") > 0).alias(rows_name),
        F.sum("n").alias("findings"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    out = stacked.groupBy(*group, "entity").agg(*aggs).where(F.col(rows_name) > 0)
    cols = [*group, "entity", rows_name, "findings"]
    if total_name is not None:
        cols.append(F.col("_rows").alias(total_name))
    return out.select(*cols)


def documents_pii_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses, Luhn-valid card numbers and IPv4 addresses per
    document source and language."""
    docs = table(spark, base_dir, "documents").select("source", "lang", "text")
    dets = [D.email(), D.credit_card(), D.ip_address_loose()]
    return entity_profile(docs, "text", dets, ["source", "lang"], rows_name="docs")


def pii_density_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contact channel and entity: notes holding it, findings and all notes."""
    notes = table(spark, base_dir, "case_notes").select("canal", "body")
    dets = [D.rut_free_text(), D.email(), D.credit_card()]
    return entity_profile(notes, "body", dets, ["canal"], rows_name="notes_with", total_name="notes")


def approx_distinct_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct e-mail tokens per commune, by a HyperLogLog sketch
    that merges across partitions instead of shuffling the tokens."""
    h = table(spark, base_dir, "account_holders").select("comuna", "email")
    token = keyed_hash(F.col("email"), DEMO_KEY)
    return h.groupBy("comuna").agg(
        F.approx_count_distinct(token, rsd=DISTINCT_RSD).cast("double").alias("approx_emails")
    )
