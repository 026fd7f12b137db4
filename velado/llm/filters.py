"""A filter of fixed size that tells for any key whether a distributed set may hold it.

The filter is one bit per key modulo its size, so it can be broadcast whatever
the size of the set. A key outside the set passes by chance more often the more
keys there are; who asks must decide such keys otherwise.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a filter in bits (16 MB).
FILTER_BITS = 1 << 27
_MAP_BITS = 32_768


def key_filter(rows: DataFrame, key: Column) -> np.ndarray:
    """Filter over the non-null ``key`` (bigint) of ``rows``, eight bits a byte."""
    place = F.pmod(key, F.lit(FILTER_BITS)) + 1  # Spark counts bits from 1
    maps = (
        rows.select(place.alias("place"))
        .where("place is not null")
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    bits = np.zeros((FILTER_BITS // _MAP_BITS, _MAP_BITS // 8), dtype=np.uint8)
    for row in maps.collect():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether the set behind ``bits`` may hold it."""
    place = keys.astype(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
