"""Removal of lines that many documents share, such as menus, notices and licence texts.

Lines are normalised and hashed, and the documents of each hash are counted. A
line over the threshold stays only in the document of largest id that holds it;
the other documents are put together again without it, in order of position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.functions.columns import bind
from velado.llm.staging import staged

_SPACE = " \t\n\x0b\f\r"
#: A line that makes up more than one in so many of all lines to drop is joined apart, so there are fewer such lines.
HOT_SHARE = 1_000


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A to Z lowered."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _without(lines: Column, dropped: Column) -> Column:
    """The lines whose positions are not in ``dropped``, joined by line feeds."""
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = 40, least_documents: int = 5
) -> DataFrame:
    """Drop lines that stand in at least ``least_documents`` documents, except in the last of these by id.

    Lines end at line feeds and are compared by ``line_key``; keys of fewer than
    ``least_length`` code points are never dropped. Returns for each row ``doc``
    (struct of all its columns), ``n_lines`` (before dropping), ``n_dropped``
    and ``kept`` (the text that is left).

    A null or empty text is one empty line. Rows that repeat an id count as one
    document. A row with a null id loses no lines and counts for no other row.
    Columns of any other name pass through in ``doc``; an empty table gives no
    rows.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col(f"`{id_column}`").cast("bigint").alias("id"), text.alias("text"))
    rows = rows.withColumn("copy", F.xxhash64("text"))  # tells rows of one id apart

    lines = rows.where("id is not null").select("id", "copy", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= least_length)
    # Two 64-bit hashes: one alone would meet by chance among billions of lines.
    lines = lines.select("id", "copy", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))

    counted = lines.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
    common = staged(counted.where(F.col("n") >= least_documents), "common-lines")
    limit = (common.agg(F.sum("n")).first()[0] or 0) // HOT_SHARE
    hot = common.where(F.col("n") > limit).select("h1", "h2", F.col("last").alias("hot_last"))
    rest = common.where(F.col("n") <= limit).select("h1", "h2", "last", F.lit(0).cast("bigint").alias("spread"))
    # Lines found among the hot ones take no part in the second join; their ids spread them over all tasks.
    found = lines.join(F.broadcast(hot), ["h1", "h2"], "left")
    found = found.withColumn("spread", F.when(F.col("hot_last").isNotNull(), F.xxhash64("id", "place")).otherwise(0))
    found = found.join(rest, ["h1", "h2", "spread"], "left").where(F.coalesce("hot_last", "last") != F.col("id"))
    dropped = found.groupBy("id", "copy").agg(F.collect_set("place").alias("dropped"))

    joined = rows.join(dropped, ["id", "copy"], "left")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        bind(F.split("text", "\n"), lambda all_lines: _without(all_lines, F.col("dropped")))
    )
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.select(
        "doc",
        n_lines.cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        kept.alias("kept"),
    )
