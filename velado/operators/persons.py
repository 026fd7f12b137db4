"""Records that belong to one person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.operators.components import connected_components
from velado.sources.scratch import written


def same_person(records: DataFrame, key: str, identifiers: Sequence[Column]) -> DataFrame:
    """For each different ``key`` (bigint) the smallest key of the same person, as ``person``.

    Two records belong to one person if they share any of the texts that
    ``identifiers`` give; a null one is missing and links nobody. This carries
    over: if A belongs with B and B with C, then A with C. Every record is linked
    only with the smallest one that has the same identifier, so an identifier
    that many records share costs one link for each. Rows with a null key are
    left out."""
    held = records.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.array(*identifiers).alias("identifiers"))
    held = written(held, "person-identifiers")
    rows = held.select("id", F.explode("identifiers").alias("identifier")).where("identifier is not null")
    shared = rows.groupBy("identifier").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    links = rows.join(shared, "identifier").select(F.col("id").alias("a"), F.col("low").alias("b"))
    linked = connected_components(links).withColumnRenamed("node", "id")
    found = held.select("id").distinct().join(linked, "id", "left")
    return found.select(F.col("id").alias(key), F.coalesce("component", "id").alias("person"))
