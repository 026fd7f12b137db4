"""Cells sampled by column against a full sort of all ranks, and the error of ratios estimated from them."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import timezone

import pandas as pd
import pytest

from velado.operators import samples
from velado.operators.samples import sample_columns
from velado.plans import discovery

KEY = "fixture-key"


def _text(value: object) -> str:
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert(timezone.utc).tz_localize(None) if value.tzinfo else value
        return value.strftime("%Y-%m-%d %H:%M:%S.%f").removesuffix(".000000")
    return str(int(value)) if isinstance(value, (int, float)) else str(value)


def _smallest(rows: list[dict], table: str, row_id: str, size: int) -> set[tuple]:
    columns = defaultdict(dict)
    for row in rows:
        for column, value in row.items():
            if value is not None and len(_text(value)) >= 3:
                rank = hashlib.sha256(f"{int(row[row_id])}{KEY}{table}.{column}".encode()).hexdigest()
                columns[column][rank] = (int(row[row_id]), _text(value))
    return {(table, c, *cell, len(held)) for c, held in columns.items() for _, cell in sorted(held.items())[:size]}


@pytest.mark.parametrize("folder, spare", [("sf0.01", 9), ("odd", 9), ("sf0.01", -25)])
def test_sample_catalog_columns(spark, data_root, monkeypatch, folder, spare):
    monkeypatch.setattr(samples, "SPARE_DEVIATIONS", spare)  # with too little to spare, the bound is widened
    expected = set()
    for table in discovery.CATALOG:
        df = pd.read_parquet(data_root / folder / f"{table}.parquet").astype(object)
        expected |= _smallest(df.where(df.notna(), None).to_dict("records"), table, df.columns[0], 1000)
    found = discovery.sample_catalog_columns(spark, str(data_root / folder))
    assert found.columns == ["table_name", "column_name", "row_id", "cell", "column_cells"]
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_rows_without_cells(spark):
    df = spark.createDataFrame([(1, None, "ab"), (None, "long enough", None)], "id int, a string, b string")
    assert sample_columns(df, "id", 10, KEY, "t").collect() == []
    assert sample_columns(df.limit(0), "id", 10, KEY, "t").collect() == []


def test_a_sparse_column_keeps_the_stated_error(spark, tmp_path):
    # One cell in 40 is filled, and one in ten of these holds an address; a sample of rows would hold few of them.
    n = 4_000_000
    sparse = "CASE WHEN id % 40 = 0 THEN CASE WHEN xxhash64(id) % 10 = 0 THEN 'a@made-up.example' ELSE 'none' END END"
    rows = spark.range(n).selectExpr("id AS holder_id", f"{sparse} AS email")
    rows.write.parquet(str(tmp_path / "account_holders.parquet"))
    found = {r.column_name: r.ratio for r in discovery.sampled_pii_ratio_estimate(spark, str(tmp_path)).collect()}
    exact = rows.where("email IS NOT NULL").selectExpr("avg(CAST(email != 'none' AS int))").first()[0]
    assert found["holder_id"] == 0 and abs(found["email"] - exact) <= 0.005
