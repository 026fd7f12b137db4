"""Where the identifiers of persons stand: an index from identifier to the columns that hold it."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.operators import detect as D

RUT, EMAIL = "CHILEAN_RUT", "EMAIL_ADDRESS"


class Source(NamedTuple):
    """A column that may hold identifiers, and which: a RUT as its whole value, RUTs in its text, e-mail addresses."""

    table: str
    column: str
    whole_rut: bool = False
    ruts: bool = False
    emails: bool = False


def plain_rut(text: Column) -> Column:
    """RUT without ``.``, ``-``, outer spaces and leading zeros, with an upper-case ``K``; NULL if it is none."""
    bare = F.upper(F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$|[.\-]", ""), "^0+", ""))
    return F.when(bare.rlike(r"^[0-9]{1,8}[0-9K]\z"), bare)


def identifiers(source: Source) -> Column:
    """Distinct identifiers in the column of ``source``: ``array<struct<entity,identifier>>``."""
    text, found = F.col(source.column), []
    if source.whole_rut:
        found.append((RUT, F.array(plain_rut(text))))
    if source.ruts:
        found.append((RUT, F.transform(D.match_texts(text, D.rut_free_text()), plain_rut)))
    if source.emails:
        found.append((EMAIL, F.transform(D.match_texts(text, D.email()), F.lower)))
    parts = [
        F.transform(F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda v: v.isNotNull()), _named(entity))
        for entity, values in found
    ]
    return F.array_distinct(F.concat(*parts))


def _named(entity: str):
    return lambda v: F.struct(F.lit(entity).alias("entity"), v.alias("identifier"))


def identifier_index(tables: dict[str, DataFrame], sources: Sequence[Source], known_from: str) -> DataFrame:
    """Rows of each column that hold an identifier: ``entity, identifier, table_name, column_name, row_count``.

    Only identifiers that table ``known_from`` holds are kept. An identifier
    counts once for a row however often it stands there. Rows are counted within
    each task first, so that an identifier of many rows costs few; then one list
    per identifier, of one entry for each column, tells where it is known from."""
    held = None
    for source in sources:
        names = F.lit(source.table).alias("table_name"), F.lit(source.column).alias("column_name")
        rows = tables[source.table].select(F.inline(identifiers(source))).select("*", *names)
        held = rows if held is None else held.unionByName(rows)
    if held is None:
        raise ValueError("no columns to search for identifiers")
    counted = held.groupBy("entity", "identifier", "table_name", "column_name").agg(F.count("*").alias("row_count"))
    places = F.collect_list(F.struct("table_name", "column_name", "row_count"))
    known = F.bool_or(F.col("table_name") == known_from)
    index = counted.groupBy("entity", "identifier").agg(places.alias("places"), known.alias("known")).where("known")
    return index.select("entity", "identifier", F.inline("places"))
