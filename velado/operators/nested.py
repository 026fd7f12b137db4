"""Cells inside nested columns: structs, arrays, maps and JSON text.

Every leaf value becomes a cell under its path, which joins field names by ``.``
and has ``[]`` after arrays. The paths of typed columns follow from the schema and
those inside JSON text from the records, so nobody has to list them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velado.functions.text import canonical_column
from velado.operators.discover import MIN_CELL_LENGTH

_CELLS = T.ArrayType(T.StructType().add("path", T.StringType()).add("cell", T.StringType()))


def json_leaves(value: object, path: str) -> Iterator[tuple[str, str]]:
    """Path and text of each leaf of a parsed JSON value but nulls."""
    open_values = [(path, value)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
        elif value is not None:
            yield path, value if isinstance(value, str) else str(value).lower()


class _Fields(dict):
    """The fields of a JSON object; a name that stands twice keeps all its values."""

    def __init__(self, pairs: list[tuple[str, object]]) -> None:
        super().__init__(pairs)
        self._pairs = pairs

    def items(self) -> list[tuple[str, object]]:
        return self._pairs


@F.pandas_udf(_CELLS)
def _json_cells(texts: pd.Series, paths: pd.Series) -> pd.Series:
    found = []
    for text, path in zip(texts, paths):
        try:
            value = None if text is None else json.loads(text, parse_int=str, parse_float=str, object_pairs_hook=_Fields)
        except (ValueError, RecursionError):
            value = text
        found.append([{"path": p, "cell": c.encode("utf-8", "replace").decode()} for p, c in json_leaves(value, path)])
    return pd.Series(found, dtype=object)


def _leaves(value: Column, dtype: T.DataType, path: Column) -> Column:
    """``array<struct<path,cell>>`` of the leaves of a typed value; NULL or an empty array without any."""
    if isinstance(dtype, T.StructType):
        inner = [_leaves(value[f.name], f.dataType, F.concat(path, F.lit(f".{f.name}"))) for f in dtype.fields]
        return F.concat(F.array().cast(_CELLS), *(F.coalesce(x, F.array().cast(_CELLS)) for x in inner))
    if isinstance(dtype, T.ArrayType):
        return F.flatten(
            F.transform(value, lambda x: F.coalesce(_leaves(x, dtype.elementType, F.concat(path, F.lit("[]"))), F.array().cast(_CELLS)))
        )
    if isinstance(dtype, T.MapType):

        def entry(x: Column) -> Column:
            under = F.concat(path, F.lit("."), x["key"].cast("string"))
            return F.coalesce(_leaves(x["value"], dtype.valueType, under), F.array().cast(_CELLS))

        return F.flatten(F.transform(F.map_entries(value), entry))
    # Numbers with a fraction take Spark's own text here: no Python runs inside arrays.
    text = value.cast("string") if isinstance(dtype, (T.FloatType, T.DoubleType)) else canonical_column(value, dtype)
    return F.array(F.struct(path.alias("path"), text.alias("cell")))


def nested_cells(df: DataFrame, json_columns: Sequence[str] = (), min_length: int = MIN_CELL_LENGTH) -> DataFrame:
    """One row per leaf value: ``path`` and ``cell``, its text.

    ``json_columns`` are top-level text columns that hold JSON. Their numbers keep
    their digits as written, and a text that is no JSON is a cell by itself. NULLs
    and texts shorter than ``min_length`` code points are dropped."""
    parts = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        found = _json_cells(value, F.lit(field.name)) if field.name in json_columns else _leaves(value, field.dataType, F.lit(field.name))
        parts.append(F.coalesce(found, F.array().cast(_CELLS)))
    return df.select(F.inline(F.concat(*parts))).where(F.length("cell") >= min_length)
