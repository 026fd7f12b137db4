"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: if an executor is lost, later steps read the
table again instead of repeating the work that made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velado.sources.scratch import scratch_dir


#: Texts sent to a Python worker at once. Spark's default of 10,000 rows suits numbers, not pages of text.
TEXTS_PER_BATCH = 1_000


def use_text_batches(spark: SparkSession) -> None:
    """Let the session send texts to Python workers in small batches, which bounds their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
