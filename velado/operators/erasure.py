"""Erasure of persons: their rows go, and so do their identifiers in the texts about others."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from velado.functions.columns import bind
from velado.operators import detect as D
from velado.operators.redact import apply_redaction
from velado.operators.subjects import plain_rut
from velado.sources.scratch import written


def _span(start: Column, end: Column, identifier: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), identifier.alias("identifier"))


def _whole_rut(text: Column) -> Column:
    """The RUT that is the whole value, as a list of one span, or an empty list."""
    span = _span(F.lit(0), F.length(text), plain_rut(text))
    return F.filter(F.array(span), lambda s: s["identifier"].isNotNull())


def _in_text(text: Column) -> Column:
    """E-mail addresses and RUTs in a text, in order of place. An address wins over a RUT inside it."""

    def spans(found: Column) -> Column:
        mails = F.transform(found["mails"], lambda m: _span(m["start"], m["end"], F.lower(m["match"])))
        apart = F.filter(
            found["ruts"], lambda r: ~F.exists(found["mails"], lambda m: (m["start"] < r["end"]) & (r["start"] < m["end"]))
        )
        return F.sort_array(F.concat(mails, F.transform(apart, lambda r: _span(r["start"], r["end"], plain_rut(r["match"])))))

    both = F.struct(D.match_spans(text, D.email()).alias("mails"), D.match_spans(text, D.rut_free_text()).alias("ruts"))
    return bind(both, spans)


def _any_in_text(text: Column) -> Column:
    """Whether :func:`_in_text` finds anything; the first match is enough."""
    return text.rlike(D.rut_free_text().java_pattern) | (text.contains("@") & text.rlike(D.email().java_pattern))


def _held_in_text(text: Column) -> Column:
    """Identifiers that :func:`_in_text` finds. Their places, which cost more, count only where a RUT may be part of an address."""
    mails, ruts = D.match_texts(text, D.email()), D.match_texts(text, D.rut_free_text())
    both = text.contains("@") & text.rlike(D.rut_free_text().java_pattern)
    return F.when(both, _in_text(text)["identifier"]).otherwise(F.concat(F.transform(mails, F.lower), F.transform(ruts, plain_rut)))


def erase_persons(
    df: DataFrame,
    key: Column,
    erased_keys: DataFrame,
    erased_identifiers: DataFrame,
    rut_columns: Sequence[str] = (),
    text_columns: Sequence[str] = (),
    replacement: str = "<BORRADO>",
    counts: Observation | None = None,
) -> tuple[DataFrame, int]:
    """``df`` without the rows of erased persons and without their identifiers; and in how many rows these were replaced.

    ``key`` tells the person of a row; a row without one stays. ``erased_keys``
    has the column ``key`` and ``erased_identifiers`` the column ``identifier``:
    RUTs in plain form and e-mail addresses in lower case. They are replaced where
    they are the whole value of ``rut_columns`` and wherever they stand in ``text_columns``.
    Once the result is written, ``counts`` tells how many rows were ``kept`` and ``removed``.

    Rows that hold no identifier go straight from ``df`` to the result. Only the
    others are set aside. Their identifiers, one short row each, are compared with
    the erased ones, and only in texts that hold an erased one their places are
    looked for. ``df`` is read once for either kind of row, so it has to give the
    same rows each time."""
    erased = erased_keys.select(F.col("key").alias("_key")).distinct().withColumn("_gone", F.lit(True))
    stays, gone = F.col("_gone").isNull(), F.count("_gone")

    def marked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", key).join(erased, "_key", "left").select(*df.columns, "_gone")

    def left(rows: DataFrame, removed_before: int = 0) -> DataFrame:
        seen = F.count_if(stays).alias("kept"), (gone + F.lit(removed_before)).alias("removed")
        return (rows.observe(counts, *seen) if counts else rows).where(stays).select(df.columns)

    places = {c: _whole_rut(F.col(c)) for c in rut_columns} | {c: _in_text(F.col(c)) for c in text_columns}
    if not places:
        return left(marked(df)), 0
    holds = [plain_rut(F.col(c)).isNotNull() for c in rut_columns] + [_any_in_text(F.col(c)) for c in text_columns]
    holds_any = F.coalesce(reduce(Column.__or__, holds), F.lit(False))
    held = [F.array(plain_rut(F.col(c))) for c in rut_columns] + [_held_in_text(F.col(c)) for c in text_columns]
    held = F.concat(*(F.coalesce(found, F.array().cast("array<string>")) for found in held))

    # Rows are counted in the stage that writes them, as only there a task that runs again counts once.
    removed, changed = Observation(), Observation()
    rows = marked(df.where(holds_any)).observe(removed, gone.alias("rows")).where(stays)
    rows = written(rows.select(*df.columns, held.alias("_held"), F.monotonically_increasing_id().alias("_row")), "erasure-rows")
    hits = rows.select("_row", F.explode("_held").alias("identifier")).join(erased_identifiers, "identifier")
    hits = hits.groupBy("_row").agg(F.collect_set("identifier").alias("_erased"))
    hits = written(hits.observe(changed, F.count("*").alias("rows")), "erasure-hits")

    def cleaned(column: str) -> Column:
        found = F.filter(places[column], lambda s: F.array_contains("_erased", s["identifier"]))
        marks = F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(replacement).alias("entity")))
        return F.when(F.col("_erased").isNull(), F.col(column)).otherwise(
            bind(marks, lambda m: apply_redaction(F.col(column), m, "{entity}"))
        )

    some = rows.join(hits, "_row", "left").select(*(cleaned(c).alias(c) if c in places else F.col(c) for c in df.columns))
    rest = marked(df.where(~holds_any)).unionByName(some.withColumn("_gone", F.lit(None).cast("boolean")))
    return left(rest, removed.get["rows"]), changed.get["rows"]
