"""Release exact traits as ranges that several people share.

People with known values of the same traits are cut in two at a value of one
trait, and each part again, as long as both sides keep enough people. The traits
take turns; one that cannot be cut passes its turn on. What is left are the
narrowest groups that cuts can give, and each is described by its own smallest
and largest values.

Equal people are counted first, so a combination of any number of people costs
one row. Parts too large for one task are cut by Spark near the median, all of
them in one pass; the others are finished by one task each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from velado.operators.release import join_same_values
from velado.sources.scratch import written

#: Different people that one task may cut; larger parts are cut by Spark first.
PART_ROWS = 50_000
#: Shares of a part at which Spark may cut it, the middle first, and the share that must stay above the cut.
_CUTS, _TOP = (0.05, 0.25, 0.5), 0.95


def middle_cut(values: np.ndarray, people: np.ndarray, least: int) -> np.ndarray | None:
    """The rows up to the value that cuts the people most evenly with ``least`` on both sides; None if no value does."""
    order = np.argsort(values, kind="stable")
    inside = np.flatnonzero(np.diff(values[order]))
    below = np.cumsum(people[order])[inside]
    above = people.sum() - below
    uneven = np.where(np.minimum(below, above) >= least, np.abs(below - above), np.iinfo(np.int64).max)
    if not len(uneven) or uneven.min() == np.iinfo(np.int64).max:
        return None
    return values <= values[order[inside[uneven.argmin()]]]


def narrow_groups(traits: np.ndarray, people: np.ndarray, least: int) -> list[np.ndarray]:
    """Row numbers of each group that no value of any trait (one row each) cuts in two of ``least`` people."""
    parts, groups = [(np.arange(len(people)), 0)], []
    while parts:
        rows, turn = parts.pop()
        for trait in (*range(turn, len(traits)), *range(turn)):
            low = middle_cut(traits[trait, rows], people[rows], least)
            if low is not None:
                parts += [(rows[low], (trait + 1) % len(traits)), (rows[~low], (trait + 1) % len(traits))]
                break
        else:
            groups.append(rows)
    return groups


def _ranges(part: pa.Table, traits: Sequence[str], least: int) -> pa.Table:
    values = np.array([part[t].fill_null(0).to_numpy() for t in traits])
    people = part["_people"].to_numpy()
    low, high, size = values.copy(), values.copy(), np.zeros(len(people), dtype=np.int64)
    for rows in narrow_groups(values, people, least):
        low[:, rows] = values[:, rows].min(axis=1, keepdims=True)
        high[:, rows] = values[:, rows].max(axis=1, keepdims=True)
        size[rows] = people[rows].sum()
    found = part.select([*traits, "_people"])
    for i, trait in enumerate(traits):
        missing = part[trait].is_null().to_numpy()
        found = found.append_column(f"{trait}_min", pa.array(low[i], mask=missing))
        found = found.append_column(f"{trait}_max", pa.array(high[i], mask=missing))
    return found.append_column("group_size", pa.array(size))


def _cut_large_parts(rows: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Name the parts in ``_part``, and cut them until one task can hold each.

    The rows of a part differ, so at least one trait has no value that nearly all of
    them share, and a cut in it leaves a twentieth of the rows on either side."""
    known = F.concat(*(F.col(t).isNotNull().cast("int").cast("string") for t in traits))
    rows, turn = rows.withColumn("_part", known), 0
    value = F.array(*(F.col(t) for t in traits))

    def cut(place: int) -> Column:
        found = F.percentile_approx(traits[place], [*_CUTS, _TOP])
        at = F.array_max(F.filter(F.slice(found, 1, len(_CUTS)), lambda x: x < F.element_at(found, -1)))
        return F.when(at.isNotNull(), F.struct(F.lit(place).alias("place"), at.alias("at")))

    while True:
        order = [(turn + i) % len(traits) for i in range(len(traits))]
        sizes = rows.groupBy("_part").agg(F.count("*").alias("rows"), F.coalesce(*map(cut, order)).alias("_cut"))
        large = written(sizes.where(F.col("rows") > PART_ROWS).select("_part", "_cut"), "cuts")
        if large.isEmpty():
            return rows
        side = F.when(F.get(value, F.col("_cut.place")) <= F.col("_cut.at"), "a").otherwise("b")
        part = F.concat("_part", F.when(F.col("_cut").isNotNull(), side).otherwise("")).alias("_part")
        rows, turn = written(rows.join(large, "_part", "left").select(*traits, "_people", part), "parts"), turn + 1


def release_in_ranges(people: DataFrame, traits: Sequence[str], least: int) -> tuple[DataFrame, dict[str, int]]:
    """``people`` with the range of each trait in their group, ``<trait>_min`` and ``<trait>_max``, and ``group_size``.

    ``people`` has one row per person and whole numbers as ``traits``. Only people
    who miss the same traits share a group, and those traits have no range. Each
    group has at least ``least`` people; whoever has fewer people missing the same
    traits is held back. The second result counts both."""
    if PART_ROWS < 2 * least / _CUTS[0]:
        raise ValueError(f"groups of {least} people are too large for parts of {PART_ROWS} rows")
    whole = [F.col(t).cast("bigint").alias(t) for t in traits]
    alike = people.select(*whole).groupBy(*traits).agg(F.count("*").alias("_people"))
    names = [*traits, "_people", *(f"{t}_{end}" for t in traits for end in ("min", "max")), "group_size"]
    schema = StructType()
    for name in names:
        schema = schema.add(name, LongType())
    parts = _cut_large_parts(written(alike, "alike"), traits).groupBy("_part")
    ranges = written(parts.applyInArrow(lambda part: _ranges(part, traits, least), schema), "ranges")
    shared = F.col("group_size") >= least
    total, released = ranges.agg(F.sum("_people"), F.sum(F.when(shared, F.col("_people")))).first()
    found = join_same_values(people, ranges.where(shared).drop("_people"), traits)
    return found, {"released": released or 0, "held_back": (total or 0) - (released or 0)}
