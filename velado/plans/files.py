"""Jobs that read and write the bundled tables as files.

Sinks overwrite a fresh folder of the session's checkpoint area and the job
returns that folder read back, so the result shows what a consumer of the
files would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velado.sources.files import csv_scan, csv_sink, parquet_sink, read_table
from velado.sources.scratch import scratch_dir


def _table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def parquet_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account movements read as Parquet with their stored schema."""
    return read_table(spark, _table_path(base_dir, "account_movements"), "parquet")


def csv_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact notes written as CSV with a header and read back with the
    stored schema; multi-line bodies, quotes, commas, spaces, NULL and ''
    survive the round trip."""
    notes = read_table(spark, _table_path(base_dir, "case_notes"), "parquet")
    out = scratch_dir(spark, "csv-sink")
    csv_sink(notes, out)
    return csv_scan(spark, out, schema=notes.schema, multiline=True)


def parquet_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log written as Parquet and read back."""
    log = read_table(spark, _table_path(base_dir, "attr_values"), "parquet")
    out = scratch_dir(spark, "parquet-sink")
    parquet_sink(log, out)
    return spark.read.parquet(out)
