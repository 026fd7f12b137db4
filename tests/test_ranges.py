"""Traits released as ranges: what every group must keep to, checked by plain Python over the same rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime
from hashlib import sha256
from itertools import combinations

import pandas as pd
import pytest

from velado.operators import ranges
from velado.operators.ranges import release_in_ranges

LEAST = 5


def _check(people: dict[object, tuple], found: dict[object, tuple], least: int) -> None:
    """``people`` have values, ``found`` pairs of bounds and a size; both by person."""
    alike, groups = defaultdict(list), defaultdict(list)
    for person, values in people.items():
        alike[tuple(v is None for v in values)].append(person)
    assert found.keys() == {p for members in alike.values() if len(members) >= least for p in members}
    for person, group in found.items():
        groups[group].append(people[person])
    for (*bounds, size), members in groups.items():
        assert len(members) == size >= least
        for (low, high), values in zip(bounds, zip(*members)):
            held = [v for v in values if v is not None]
            assert len(held) in (0, size) and (low, high) == ((min(held), max(held)) if held else (None, None))
            # No threshold leaves enough people on both sides.
            assert all(sum(v <= t for v in held) < least or sum(v > t for v in held) < least for t in set(held))
    for a, b in combinations(groups, 2):
        pairs = [(x, y) for x, y in zip(a[:-1], b[:-1])]
        if all((x[0] is None) == (y[0] is None) for x, y in pairs):
            assert any(x[0] is not None and (x[1] < y[0] or y[1] < x[0]) for x, y in pairs)


def _born(text: str | None) -> int | None:
    text = (text or "").strip()
    for form, shape in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%d/%m/%Y", r"\d\d/\d\d/\d{4}"), ("%d-%m-%Y", r"\d\d-\d\d-\d{4}"), ("%Y%m%d", r"\d{8}")):
        if re.fullmatch(shape, text, re.ASCII):
            try:
                return datetime.strptime(text, form).year
            except ValueError:
                return None
    return None


def _salary(text: str | None) -> int | None:
    text = re.sub(r"[$\s]", "", text or "")
    text = text.replace(".", "") if re.fullmatch(r"\d{1,3}(\.\d{3})+", text, re.ASCII) else text
    return int(text.split(".")[0]) if re.fullmatch(r"\d{1,15}(\.\d+)?", text, re.ASCII) else None


@pytest.mark.parametrize("part_rows", [50_000, 120])
def test_frequent_values_and_missing_traits(spark, monkeypatch, part_rows):
    monkeypatch.setattr(ranges, "PART_ROWS", part_rows)
    pick = random.Random(4)
    # Most people share one value of the first two traits.
    people = {i: (7 if i % 19 else pick.randrange(20), None if i % 23 == 0 else i % 40 // 39, pick.randrange(500)) for i in range(1500)}
    people |= {2000 + i: (None, None, 5) for i in range(2)} | {3000 + i: (None, None, None) for i in range(3)}
    df = spark.createDataFrame([(i, *v, "x") for i, v in people.items()], "id int, a int, b int, c int, note string")
    found, counts = release_in_ranges(df, ["a", "b", "c"], least=3)
    assert counts == {"released": 1503, "held_back": 2}
    groups = {r.id: ((r.a_min, r.a_max), (r.b_min, r.b_max), (r.c_min, r.c_max), r.group_size) for r in found.collect()}
    _check(people, groups, 3)
    assert release_in_ranges(df.limit(0), ["a", "b", "c"], least=3)[1] == {"released": 0, "held_back": 0}
