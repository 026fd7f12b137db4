"""Connected components, within one task and over a distributed table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velado.sources.scratch import written

#: Links that a task takes at once (a few megabytes).
TASK_LINKS = 200_000


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count - 1`` the smallest node reachable over the links ``left[i] - right[i]``."""
    labels = np.arange(count)
    while True:
        lower = labels.copy()
        np.minimum.at(lower, left, labels[right])
        np.minimum.at(lower, right, labels[left])
        lower = lower[lower]
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def _stars(links: list[np.ndarray]) -> pa.RecordBatch:
    """Each node of some links that is not the smallest of its component there, and that smallest one."""
    ids, ends = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1), return_inverse=True)
    left, right = ends.reshape(2, -1)
    roots = local_components(len(ids), left, right)
    below = roots < np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[below]), pa.array(ids[roots[below]])], names=["node", "low"])


def _contracted(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars, about ``most`` links at a time."""
    links: list[np.ndarray] = []
    for batch in batches:
        links.append(np.stack([batch.column("node").to_numpy(), batch.column("low").to_numpy()]))
        if sum(x.shape[1] for x in links) > most:
            yield _stars(links)
            links = []
    yield _stars(links)


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b`` (bigint); order, repeats, nulls
    and links of an id with itself do not matter. Returns ``node`` and
    ``component`` for every id that has a link and is not itself the smallest
    of its component; an empty table of links gives an empty result.

    Each task first replaces the links that it holds by stars: every node hangs on
    the smallest one that it reaches there. Between two such steps, each pass hangs
    the neighbours of a node on its smallest neighbour, first the larger ones, then
    the smaller ones, which brings the links of different tasks together. Minima are
    aggregated before the shuffle, so a node with very many links costs no task more
    than its share. Once no more than ``task_links`` links remain, one task finishes them.
    """

    def contracted(stars: DataFrame) -> DataFrame:
        return written(stars.mapInArrow(lambda batches: _contracted(batches, task_links), "node bigint, low bigint"), "links")

    stars = contracted(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")))
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now[0] <= task_links:
            stars = contracted(stars.coalesce(1))
        if now[0] <= task_links or now == state:
            return stars.withColumnRenamed("low", "component")
        state = now
        minima = (
            stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
            .groupBy(F.col("node").alias("low"))
            .agg(F.min("low").alias("lowest"))
        )
        large = stars.join(minima, "low").select("node", F.least("low", "lowest").alias("low"))
        lowest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("lowest").alias("low"))
        stars = contracted(small.where("node <> low").distinct())
