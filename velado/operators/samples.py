"""Samples of cells drawn column by column, so that sparse columns are judged as reliably as full ones.

A cell's rank is a keyed hash of its row's key and its column. The cells of
smallest rank are a random sample that is the same on every run, and the sample
of a whole table follows from those of its parts. Cells are counted first. That
gives each column a bound on the rank, so one more pass finds the few cells
below it, and nothing else is sorted or sent between tasks.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velado.functions.text import canonical_text
from velado.functions.tokens import keyed_hash
from velado.operators.discover import MIN_CELL_LENGTH
from velado.sources.scratch import written

#: Cells kept beyond those wanted, in standard deviations: it is next to impossible that too few are left.
SPARE_DEVIATIONS = 9


def _cell(df: DataFrame, column: str) -> Column:
    text = canonical_text(df, column)
    return F.when(F.length(text) >= MIN_CELL_LENGTH, text)


def cells_per_column(df: DataFrame, row_id: str | None = None) -> dict[str, int]:
    """Number of filled cells of each column. With ``row_id``, copies of a row count once."""
    held = [_cell(df, c).isNotNull().alias(f"held_{i}") for i, c in enumerate(df.columns)]
    if row_id is None:
        rows = df.select(*held)
    else:
        known = df.where(F.col(row_id).isNotNull())
        rows = known.groupBy(row_id).agg(*(F.bool_or(h).alias(f"held_{i}") for i, h in enumerate(held)))
    counts = rows.agg(*(F.count_if(f"held_{i}") for i in range(len(held)))).first()
    return dict(zip(df.columns, counts))


def cells_below(df: DataFrame, row_id: str, key: bytes | str, salt: str, shares: dict[str, float]) -> DataFrame:
    """Filled cells whose rank lies in the first ``shares[column]`` of all ranks: ``column_name, row_id, rank, cell``."""
    drawn = []
    for column, share in shares.items():
        rank = keyed_hash(canonical_text(df, row_id), key, f"{salt}.{column}")
        bound = f"{int(share * 16**12):012x}" if share < 1 else "g"  # after all hexadecimal digits
        cell = _cell(df, column)
        entry = F.struct(F.lit(column).alias("column_name"), F.col(row_id).alias("row_id"), rank.alias("rank"), cell.alias("cell"))
        drawn.append(F.when(cell.isNotNull() & (rank < bound), entry))
    return df.select(F.inline(F.array_compact(F.array(*drawn))))


def sample_columns(df: DataFrame, row_id: str, size: int, key: bytes | str, salt: str) -> DataFrame:
    """From every column the ``size`` filled cells of smallest rank, or all if there are fewer.

    Returns ``column_name, row_id, cell, column_cells``; the last is the number of
    filled cells of the column. Copies of a row (equal in ``row_id``) count once,
    and rows without ``row_id`` do not count."""
    held = {column: n for column, n in cells_per_column(df, row_id).items() if n}
    if not held:
        held = dict.fromkeys(df.columns, 0)
    wanted = size + SPARE_DEVIATIONS * ceil(sqrt(size))
    while True:
        shares = {column: wanted / max(n, 1) for column, n in held.items()}
        found = cells_below(df.where(F.col(row_id).isNotNull()), row_id, key, salt, shares)
        drawn = written(found.dropDuplicates(["column_name", "row_id"]), "drawn-cells")
        enough = {r["column_name"]: r["count"] for r in drawn.groupBy("column_name").count().collect()}
        if all(enough.get(column, 0) >= min(size, n) for column, n in held.items()):
            break
        wanted *= 2
    place = F.row_number().over(Window.partitionBy("column_name").orderBy("rank", "row_id"))
    cells = F.create_map(*(F.lit(x) for pair in held.items() for x in pair))[F.col("column_name")].cast("bigint")
    return drawn.withColumn("_place", place).where(F.col("_place") <= size).select("column_name", "row_id", "cell", cells.alias("column_cells"))
