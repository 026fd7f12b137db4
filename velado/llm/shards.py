"""Training shards by vector bin packing: bytes, tokens and rows are balanced together.

Documents with equal texts form one item. An item has a share of all bytes, of
all tokens and of all rows; a shard has capacity left in each. Items go, the
largest first, to the shard where the dot product of the item with the capacity
left is highest, so a shard short of bytes attracts items heavy in bytes.

The few items that weigh much in a shard are placed first, on the driver. All
others are dealt by hash into packs of bounded size, and each pack fills its
part of the capacity that is left, as a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velado.llm.staging import staged

#: An item over 1/16 of a shard is placed on the driver: at most 48 per shard. A pack holds so many items on average.
LARGE, PACK_ITEMS = 16, 20_000
#: Bytes that a document takes besides its text, and rows numbered in one go.
ROW_BYTES, NUMBERED_ROWS = 16, 50_000

_SIZES = ["bytes", "tokens", "rows"]
#: Balance of bytes counts most; tokens mostly follow it.
_WEIGHTS = np.array([4.0, 1.0, 1.0])


def place_items(shares: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Shard of each item; ``shares`` and ``left`` have a column per dimension, ``left`` is updated."""
    shards = np.zeros(len(shares), dtype=np.int64)
    weighted = shares * _WEIGHTS
    for item in np.lexsort((np.arange(len(shares)), -shares.max(axis=1))) if len(shares) else ():
        shards[item] = best = int(np.argmax(left @ weighted[item]))
        left[best] -= shares[item]
    return shards


def pack_shards(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", tokens: Column | None = None
) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes, tokens and rows.

    ``tokens`` is a column with the token count of a document; by default its
    white space is counted. Returns for each row ``id``, ``size`` (bytes of the
    text and ``ROW_BYTES``), ``text_crc32``, ``shard`` (from 0) and ``slot``
    (its place in the shard, gapless from 0).

    Equal texts share a shard unless together they exceed half of one; then
    they are split. Null texts count as equal and as 0 bytes. Repeated rows and
    null ids are placed like any other row; an empty table gives no rows.
    """
    text = F.col(f"`{text_column}`")
    spaces = F.length(text) - F.length(F.translate(text, " \n\t\r", ""))
    rows = staged(
        docs.select(
            F.col(f"`{id_column}`").alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).alias("text_crc32"),
            F.coalesce(spaces + 1 if tokens is None else tokens, F.lit(0)).cast("bigint").alias("tokens"),
            F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("alike"),
        ),
        "shard-rows",
    )
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    totals = [max(total[s] or 0, 1) for s in _SIZES]
    share = F.greatest(*(F.col(s) / n for s, n in zip(_SIZES, totals, strict=True)))

    heavy = rows.groupBy("alike").agg(*sums).where(share * shards > 0.5)  # at most six per shard
    parts = heavy.select("alike", F.ceil(share * shards * 4).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(parts), "alike", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)).cast("int")
    )
    items = staged(rows.groupBy("alike", "part").agg(*sums), "shard-items")

    left = np.full((shards, 3), 1 / shards)
    large = items.where(share * shards * LARGE > 1).orderBy("alike", "part").toPandas()
    large["shard"] = place_items(large[_SIZES].to_numpy(dtype=np.float64) / totals, left)
    spark = docs.sparkSession
    schema = items.select("alike", "part", F.lit(0).cast("bigint").alias("shard")).schema
    placed = spark.createDataFrame([(tuple(r.alike), r.part, r.shard) for r in large.itertuples()], schema)

    small = items.where(share * shards * LARGE <= 1)
    packs = -(-items.count() // PACK_ITEMS) or 1
    rest = np.maximum(left, 0)
    rest /= np.maximum(rest.sum(axis=0), 1e-300)

    def place(pack: pd.DataFrame) -> pd.DataFrame:
        shares = pack[_SIZES].to_numpy(dtype=np.float64) / totals
        pack["shard"] = place_items(shares, rest * shares.sum(axis=0))
        return pack[["alike", "part", "shard"]]

    dealt = small.withColumn("pack", F.pmod(F.xxhash64("alike", "part"), F.lit(packs)))
    placed = placed.unionByName(dealt.groupBy("pack").applyInPandas(place, schema))

    buckets = -(-int(total["rows"]) // (shards * NUMBERED_ROWS)) or 1
    located = staged(
        rows.join(placed, ["alike", "part"])
        .select("id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"))
        .withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets))),
        "shard-places",
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = located.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    offsets = offsets.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = Window.partitionBy("shard", "bucket").orderBy("id", "size", "text_crc32")
    return (
        located.withColumn("number", F.row_number().over(own))
        .join(offsets, ["shard", "bucket"])
        .select("id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )
