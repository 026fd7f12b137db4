"""Joins on tokens.

Tokens issued in one domain by a keyed hash (or by format-preserving
encryption) link exactly the rows the plain keys link; tokens of different
domains link nothing. A shape token does not keep links exact, since distinct
values may share one.

Business keys are often skewed: a pooled account can hold a large share of one
side. Spark's adaptive execution splits such keys while the join runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPREAD = "__spread"


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    left_token: Column,
    right_token: Column,
    how: str = "inner",
    token_name: str = "token",
) -> DataFrame:
    """Join two tables on tokens computed on each side; NULL tokens never join.
    The shared token is kept as ``token_name``. ``how`` is ``inner`` or ``left``.

    A left join keeps its rows without a token. A second key, which no row of
    the other side has, spreads them over all tasks."""
    if how not in ("inner", "left"):
        raise ValueError("keyed_join supports inner and left joins")
    lt = left.withColumn(token_name, left_token)
    rt = right.withColumn(token_name, right_token).where(F.col(token_name).isNotNull())
    if how == "inner":
        return lt.where(F.col(token_name).isNotNull()).join(rt, token_name)
    spread = F.when(F.col(token_name).isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])).otherwise(F.lit(0))
    joined = lt.withColumn(_SPREAD, spread).join(rt.withColumn(_SPREAD, F.lit(0).cast("bigint")), [token_name, _SPREAD], "left")
    return joined.drop(_SPREAD)


def join_row_count(left_keys: DataFrame, right_keys: DataFrame, on: str) -> DataFrame:
    """The row count of ``left.join(right, on)`` without building the join:
    both sides are counted per key first, so a hot key costs one row."""
    lc = left_keys.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("l"))
    rc = right_keys.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("r"))
    return lc.join(rc, on).agg(F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0)).cast("long").alias("rows"))
