"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. Every text becomes the set of its distinct word shingles and, from it, a
   sketch: in rounds, each shingle is thrown into one bin of the sketch, and a
   bin keeps its smallest value of the earliest round that reached it. The
   second half of the rounds aims at one bin each, so every bin fills, and two
   sketches agree in a bin with a probability equal to the sets' similarity.
2. Documents with equal sets collapse into one. The others meet in buckets of
   equal bands (runs of bins). Only the links from each bucket's smallest
   document to its others are kept, so a bucket of n documents costs n rows;
   their components are the candidate groups, which no link can leave.
3. Inside a candidate group all links are decided on the full sets. First every
   set is compared with that of the group's smallest document. By the triangle
   inequality of the Jaccard distance only documents near or beyond the limit
   still need each other; these are compared in tiles of bounded size, and there
   only where they share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from velado.llm.filters import key_filter, may_hold
from velado.llm.staging import staged
from velado.llm.words import Words, hashed_words, mix
from velado.operators.components import connected_components

#: Bands and bins per band. Two sets of similarity 0.8 share no band once in seven million pairs.
BANDS, BAND_BINS = 30, 4
BINS = BANDS * BAND_BINS
#: Bytes of shingle hashes of one block of a tile.
BLOCK_BYTES = 16 << 20
#: A candidate group with more than one in so many of all members is spread over as many tasks.
HOT_SHARE = 100

_EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64((1 << 55) - 1)


def _distinct_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, and the text of each, in order of text and hash."""
    hashes, owner = words.shingles(length)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def sketches(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Sketch of each of ``count`` sets: ``BINS`` values a row; the row of an empty set stays unfilled."""
    result = np.full(count * BINS, _EMPTY)
    for turn in range(2 * BINS):
        salted = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < BINS:
            bins = ((salted >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
        else:
            bins = np.full(len(hashes), turn - BINS)
        np.minimum.at(result, owner * BINS + bins, (np.uint64(turn) << np.uint64(55)) | (mix(salted) & _VALUE_BITS))
        unfilled = (result.reshape(count, BINS) == _EMPTY).any(axis=1)
        keep = unfilled[owner]
        if not keep.any():
            break
        hashes, owner = hashes[keep], owner[keep]
    return result.reshape(count, BINS)


def _band_keys(table: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; bands at different places never share a key but by chance."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(table), axis=0)
    for part in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + table[:, part::BAND_BINS])
    return keys


def _sketch_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text"), fold_case=True):
            count = len(words.bounds) - 1
            hashes, owner = _distinct_shingles(words, length)
            sizes = np.bincount(owner, minlength=count)
            digests = [np.zeros(count, dtype=np.uint64) for _ in range(2)]
            for digest, salt in zip(digests, (0x51ED270B7F4A7C15, 0xA0761D6478BD642F), strict=True):
                np.add.at(digest, owner, mix(hashes ^ np.uint64(salt)))
            keys = _band_keys(sketches(hashes, owner, count)).astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(words.first, count),
                    pa.array(sizes.astype(np.int64)),
                    *(pa.array(d.view(np.int64)) for d in digests),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[sizes > 0].ravel())),
                ],
                names=["id", "n_shingles", "digest_a", "digest_b", "bands"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch], length: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(may_hold(wanted, batch.column("id").to_numpy())))
        for words in hashed_words(batch.column("text"), fold_case=True):
            count = len(words.bounds) - 1
            hashes, owner = _distinct_shingles(words, length)
            bounds = np.searchsorted(owner, np.arange(count + 1))
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(words.first, count), pa.array(sets, pa.binary())], names=["id", "shingles"]
            )


@F.pandas_udf(LongType())
def _shared(left: pd.Series, right: pd.Series) -> pd.Series:
    """Number of hashes that two sorted sets share."""

    def count(a: bytes, b: bytes) -> int:
        return len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))

    return pd.Series([count(a, b) for a, b in zip(left, right, strict=True)], dtype="int64")


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity, over any chain, reaches ``percent``.

    Each set is put in order of how few of the others hold its hashes. Two sets of
    that similarity share one of their first, rarest hashes, so only sets that do
    are compared: texts that have nothing but a common passage in common are not.

    Walks each component once: a set that was reached is compared only with
    those not reached yet, so the links form a tree for each component.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    codes = np.argsort(np.argsort(counts, kind="stable"))[codes]
    codes = codes[np.lexsort((codes, owner))]
    heads = sizes + 1 + -percent * sizes // 100  # hashes that can be the first shared one
    head = np.flatnonzero(np.arange(len(codes)) - starts[owner] < heads[owner])
    head = head[np.argsort(codes[head], kind="stable")]
    marked = np.zeros(len(counts), dtype=bool)
    waiting = np.ones(len(sets), dtype=bool)
    open_codes, open_owner, reached = codes[head], owner[head], 0
    links = []
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            at = queue.pop()
            own = codes[starts[at] : starts[at + 1]]
            sides = (np.searchsorted(open_codes, own[: heads[at]], side).tolist() for side in ("left", "right"))
            met = np.zeros(len(sets), dtype=bool)
            for a, b in zip(*sides, strict=True):
                met[open_owner[a:b]] = True
            near = np.flatnonzero(met & waiting)
            if len(near):
                ends = np.cumsum(sizes[near])
                place = np.arange(ends[-1]) + np.repeat(starts[near] - ends + sizes[near], sizes[near])
                marked[own] = True
                shared = np.add.reduceat(marked[codes[place]], ends - sizes[near], dtype=np.int64)
                marked[own] = False
                near = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            links += [(at, int(x)) for x in near]
            queue += near.tolist()
            waiting[near] = False
            reached += 1 + len(near)
            if 4 * reached > waiting.sum():
                keep = waiting[open_owner]
                open_codes, open_owner, reached = open_codes[keep], open_owner[keep], 0
    return links


def _join_groups(rows: DataFrame, facts: DataFrame, large: Column) -> DataFrame:
    """Join each row with the facts of its group. Those of ``large`` groups are repeated, and the rows dealt out among them."""
    own = F.when(large, F.pmod(F.xxhash64("id"), F.lit(HOT_SHARE)).cast("int")).otherwise(0)
    parts = F.when(large, F.sequence(F.lit(0), F.lit(HOT_SHARE - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("part", own).join(facts.withColumn("part", F.explode(parts)), ["grp", "part"]).drop("part")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % alike.

    Similarity is shared shingles over all shingles of both documents; A to Z
    count as lower case, and a text of fewer words than a shingle is one
    shingle as a whole. Returns for each row ``id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id reachable over links, its own included)
    and ``kept`` (whether it is that smallest one).

    A null or wordless text has no shingles and is linked with nothing. A row
    with a null id is kept, with a null component. Rows that repeat an id share
    its component. Other columns are not read; an empty table gives no rows.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sketched = staged(
        texts.mapInArrow(
            lambda batches: _sketch_batches(batches, shingle_words),
            "id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>",
        ),
        "sketches",
    )
    sets = ["digest_a", "digest_b", "n_shingles"]
    equal = (
        sketched.where("id is not null and n_shingles > 0")
        .groupBy(*sets)
        .agg(F.min("id").alias("first"), F.min("bands").alias("bands"))
    )
    rows = equal.select("first", F.explode("bands").alias("bucket"))
    buckets = rows.groupBy("bucket").agg(F.min("first").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(rows.join(buckets, "bucket").select("a", F.col("first").alias("b")))
    members = groups.select(F.col("node").alias("id"), F.col("component").alias("grp"))
    members = staged(members.unionByName(members.select(F.col("grp").alias("id"), "grp").distinct()), "members")
    sizes = members.groupBy("grp").count().where(F.col("count") > members.count() / HOT_SHARE)
    large = F.col("grp").isin([row["grp"] for row in sizes.collect()])  # fewer than HOT_SHARE groups
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(members, F.col("id")))
    sets_of = texts.where("id is not null").mapInArrow(
        lambda batches: _set_batches(batches, shingle_words, wanted.value), "id bigint, shingles binary"
    )
    full = staged(sets_of.join(members, "id").dropDuplicates(["id"]).select("id", "grp", "shingles"), "shingle-sets")
    size = (F.octet_length("shingles") / 8).cast("bigint")
    leaders = full.where("id = grp").select("grp", F.col("shingles").alias("lead"))
    total = size + (F.octet_length("lead") / 8).cast("bigint")
    compared = staged(
        _join_groups(full, leaders, large)
        .withColumn("shared", _shared("shingles", "lead"))
        .select("id", "grp", "shared", (total - F.col("shared")).alias("both"), F.octet_length("shingles").alias("bytes"))
        .withColumn("linked", F.expr(f"100 * shared >= {percent} * both"))
        .withColumn("distance", 1 - F.col("shared") / F.col("both")),
        "compared",
    )
    reach = 1 - percent / 100 + 1e-9
    beyond = compared.where("not linked").groupBy("grp").agg((F.min("distance") - reach).alias("nearest"))
    rest = _join_groups(compared, beyond, large).where("not linked or distance >= nearest")
    blocks = rest.groupBy("grp").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tiles = (
        _join_groups(rest, blocks.where("n > 1"), large)
        .select("id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .join(full, "id")
        .select("id", "grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "shingles")
    )

    def link_tile(tile: pd.DataFrame) -> pd.DataFrame:
        ids = tile["id"].to_numpy()
        links = linked_sets([np.frombuffer(s, np.uint64) for s in tile["shingles"]], percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    links = tiles.groupBy("grp", "i", "j").applyInPandas(link_tile, "a bigint, b bigint")
    links = links.unionByName(compared.where("linked").select(F.col("id").alias("a"), F.col("grp").alias("b")))
    found = connected_components(links).select(F.col("node").alias("first"), "component")
    return (
        sketched.join(equal.select(*sets, "first"), sets, "left")
        .join(found, "first", "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
