"""Leaf cells of nested columns and JSON text, on rows made up for the test."""

from __future__ import annotations

from velado.operators.nested import nested_cells

SCHEMA = "id int, who struct<name:string, tags:array<string>, at:array<array<struct<x:double>>>>, kinds map<string,array<int>>, raw string"
TEXT = r'{"a": [{"b": "xñ\n1"}, {"b": null}, [true]], "n": 12345678901234567890.10, "n": 777, "": "empty name", "deep": {"er": ""}}'


def _cells(spark, rows, **options) -> list[tuple]:
    return sorted(tuple(r) for r in nested_cells(spark.createDataFrame(rows, SCHEMA), **options).collect())


def test_every_leaf_has_its_path(spark):
    rows = [
        (1234, ("Ana", ["one", None, "two"], [[(1.5,), None], None]), {"k": [100, 2], "none": None}, TEXT),
        (1, None, None, None),
        (2, (None, None, None), {}, "no JSON"),
    ]
    assert _cells(spark, rows, json_columns=["raw"]) == sorted(
        [
            ("id", "1234"),
            ("who.name", "Ana"),
            ("who.tags[]", "one"),
            ("who.tags[]", "two"),
            ("who.at[][].x", "1.5"),
            ("kinds.k[]", "100"),
            ("raw.a[].b", "xñ\n1"),
            ("raw.a[][]", "true"),
            ("raw.n", "12345678901234567890.10"),
            ("raw.n", "777"),
            ("raw.", "empty name"),
            ("raw", "no JSON"),
        ]
    )
    assert ("raw", TEXT) in _cells(spark, rows)
    assert _cells(spark, []) == []


def test_unusual_json(spark):
    deep = "[" * 3000 + "1" + "]" * 3000
    rows = [(1, None, None, text) for text in ("", "null", "12345", '"\\ud800abc"', deep, "{", "[[], {}]")]
    found = [c for c in _cells(spark, rows, json_columns=["raw"]) if len(c[1]) < 100]
    assert found == [("raw", "12345"), ("raw", "?abc")]
