"""Near-duplicate embeddings by exact cosine, compared in tiles in order of principal components.

Equal vectors first collapse into one. The others are turned into the basis of
their principal components, where the leading coordinates carry most of a
vector. They are cut into blocks along the first one; two blocks meet only if
vectors of theirs can be near enough. In such a tile, inner products accumulate
a few coordinates at a time. The norms of what is left bound the rest of each
product, and a pair is dropped as soon as it cannot reach the threshold. Cosines
of the pairs that remain are computed in double precision from the vectors as
they were given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velado.llm.staging import staged
from velado.operators.components import connected_components, local_components

#: Vectors of one block at most, on average; width of a block along the first component; coordinates added at a time.
BLOCK_ROWS, BLOCK_WIDTH, STEP = 2_048, 0.25, 16
#: Bytes of the vectors of all pairs that are compared at once.
PAIR_BYTES = 32 << 20
_SLACK = 1e-9


def _moments(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Sums of the outer products of the unit vectors, by number of dimensions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch.column("vector").to_pylist()
            for dims in {len(r) for r in rows}:
                units = _units(np.array([r for r in rows if len(r) == dims], dtype=np.float64))
                sums[dims] = sums.get(dims, 0) + units.T @ units
        for dims, total in sums.items():
            cells = [pa.array([dims] * dims, pa.int32()), pa.array(np.arange(dims, dtype=np.int32)), pa.array(total.tolist())]
            yield pa.RecordBatch.from_arrays(cells, names=["dims", "row", "sums"])

    rows = (
        vectors.mapInArrow(add, "dims int, row int, sums array<double>")
        .select("dims", "row", F.posexplode("sums").alias("col", "value"))
        .groupBy("dims", "row", "col")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    return {int(d): g.sort_values(["row", "col"])["value"].to_numpy().reshape(d, d) for d, g in rows.groupby("dims")}


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def close_pairs(left: np.ndarray, right: np.ndarray, basis: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors) whose inner product reaches ``threshold``.

    Goes through ``left`` in slices, so that ``PAIR_BYTES`` hold the vectors of all pairs of a slice."""
    b = right @ basis
    rest_b = np.sqrt(np.maximum(1 - np.cumsum(b * b, axis=1), 0))
    step = max(1, PAIR_BYTES // max(right.nbytes, 1))
    found = []
    for first in range(0, len(left), step):
        part = left[first : first + step]
        a = part @ basis
        rest_a = np.sqrt(np.maximum(1 - np.cumsum(a * a, axis=1), 0))
        i, j = _near_rows(a, b, rest_a, rest_b, threshold - _SLACK)
        exact = np.einsum("ij,ij->i", part[i], right[j]) >= threshold
        found.append((first + i[exact], j[exact]))
    i, j = zip(*found) if found else ((), ())
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in (i, j))


def _near_rows(a: np.ndarray, b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose inner product may reach ``least``; some dimensions at a time, and the norms of the rest bound what is left."""
    end = min(STEP, a.shape[1])
    sums = a[:, :end] @ b[:, :end].T
    i, j = np.nonzero(sums + np.outer(rest_a[:, end - 1], rest_b[:, end - 1]) >= least)
    sums = sums[i, j]
    while end < a.shape[1] and len(i):
        part = slice(end, end + STEP)
        end = min(end + STEP, a.shape[1])
        sums = sums + np.einsum("ij,ij->i", a[i, part], b[j, part])
        keep = sums + rest_a[i, end - 1] * rest_b[j, end - 1] >= least
        i, j, sums = i[keep], j[keep], sums[keep]
    return i, j


def similar_vectors(
    vectors: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``, and group what is linked.

    Returns for each row ``id``, ``n_links`` (other vectors it is linked with),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether it is that smallest one).

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    and those with a null label link with nothing; neither do vectors of
    different length. A row with a null id is kept, has a null component and
    links with nothing. Ids are taken as unique: a repeated row counts as a
    further vector. Other columns are not read.
    """
    rows = vectors.select(
        F.col(f"`{id_column}`").cast("bigint").alias("id"),
        F.col(f"`{label_column}`").alias("label"),
        F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where("id is not null and label is not null").where(finite & F.exists("vector", lambda x: x != 0))
    distinct = staged(valid.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")

    bases = {dims: np.linalg.eigh(total)[1][:, ::-1] for dims, total in _moments(distinct.select("vector")).items()}
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(bases)

    @F.arrow_udf("double")
    def leading(values: pa.Array) -> pa.Array:
        axes = {dims: basis[:, 0] for dims, basis in shared.value.items()}
        return pa.array([float(_units(np.array([v]))[0] @ axes[len(v)]) for v in values.to_pylist()], pa.float64())

    kind = ["label", "dims"]
    placed = distinct.withColumns({"dims": F.size("vector"), "cell": F.floor(leading("vector") / BLOCK_WIDTH).cast("int")})
    sizes = placed.groupBy(*kind, "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    blocks = sizes.select(*kind, "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    near = int(np.ceil(np.sqrt(max(2 - 2 * threshold, 0)) / BLOCK_WIDTH))
    a, b = blocks.alias("a"), blocks.alias("b")
    reachable = (
        a.join(b, kind)
        .where(f"struct(a.cell, a.part) <= struct(b.cell, b.part) and b.cell - a.cell <= {near}")
        .select(*kind, F.struct("a.cell", "a.part").alias("low"), F.struct("b.cell", "b.part").alias("high"))
    )
    sides = reachable.select(*kind, "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    in_block = placed.join(sizes, [*kind, "cell"]).select(
        *kind, "first", "copies", "vector", F.struct("cell", F.pmod(F.xxhash64("first"), "parts").cast("int").alias("part")).alias("block")
    )
    tiles = in_block.join(sides, [*kind, "block"]).withColumn("is_low", F.col("block") == F.col("low")).drop("block")

    def link_tile(tile: pd.DataFrame) -> pd.DataFrame:
        units = _units(np.array(tile["vector"].tolist(), dtype=np.float64))
        low = np.flatnonzero(tile["is_low"])
        high = np.flatnonzero(~tile["is_low"])
        i, j = close_pairs(units[low], units[high if len(high) else low], shared.value[units.shape[1]], threshold)
        i, j = low[i], (high if len(high) else low)[j]
        if not len(high):
            i, j = i[i < j], j[i < j]
        copies, ids = tile["copies"].to_numpy(), tile["first"].to_numpy()
        links = np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile))
        linked = np.flatnonzero(links)
        root = ids[local_components(len(tile), i, j)]
        return pd.DataFrame({"a": ids[linked], "b": root[linked], "links": links[linked].astype(np.int64)})

    found = staged(tiles.groupBy(*kind, "low", "high").applyInPandas(link_tile, "a bigint, b bigint, links bigint"), "vector-links")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found).select(F.col("node").alias("first"), "component")
    classes = (
        distinct.join(links, "first", "left")
        .join(components, "first", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    counted = valid.join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    others = rows.where(~F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    alone = others.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return counted.unionByName(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
