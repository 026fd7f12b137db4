"""Canonical text of a cell: the exact string that tokens and detectors see.

Tokens are only stable if every engine renders a value to the same text. The
rules are those of Python's ``str()`` for the types where it is defined and
sensible, independent of the session time zone:

* strings unchanged; integers in plain decimal; decimals in plain notation
  with their scale (``218.85``, ``-5.00``); dates ``yyyy-MM-dd``;
* timestamps in UTC as ``yyyy-MM-dd HH:mm:ss``, followed by ``.`` and six
  fraction digits only when the fraction is not zero (``timestamp_ntz`` the
  same, on its wall clock);
* booleans ``True``/``False``; doubles and floats as Python's shortest
  repr (``10000000.0``, ``1e+16``, ``nan``, ``inf``), floats widened first;
  this is the only type rendered outside the JVM;
* binary as lower-case hex; arrays, maps and structs as JSON.

NULL stays NULL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_US = 86_400_000_000


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_timestamp_text(ts: Column) -> Column:
    """Render a ``timestamp`` column in UTC without consulting the session zone."""
    us = F.unix_micros(ts)
    tod = F.pmod(us, F.lit(_DAY_US))
    days = ((us - tod) / F.lit(_DAY_US)).cast("int")
    secs = (tod / F.lit(1_000_000)).cast("long")
    frac = F.pmod(us, F.lit(1_000_000))
    clock = F.concat_ws(
        ":",
        _two((secs / 3600).cast("long")),
        _two(F.pmod((secs / 60).cast("long"), F.lit(60))),
        _two(F.pmod(secs, F.lit(60))),
    )
    text = F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit(" "),
        clock,
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
    return F.when(ts.isNotNull(), text)


def ntz_timestamp_text(ts: Column) -> Column:
    """Render a ``timestamp_ntz`` column on its wall clock with six fraction digits."""
    s = ts.cast("string")
    whole = F.substring_index(s, ".", 1)
    frac = F.when(F.instr(s, ".") > 0, F.rpad(F.substring_index(s, ".", -1), 6, "0"))
    return F.when(frac.isNull() | (frac == "000000"), whole).otherwise(F.concat(whole, F.lit("."), frac))


@F.pandas_udf(T.StringType())
def _python_float_repr(x: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or v != v else repr(float(v)) for v in x.tolist()], dtype=object)


def python_double_text(x: Column) -> Column:
    """Render a double as Python's ``repr(float)`` does (``1e+16``, ``nan``).

    Python's switch between positional and scientific notation and its exponent
    format have no single Spark equivalent, so this one type goes through a
    vectorized (Arrow-batched) helper. NaN is rendered inside Spark because
    Arrow hands it over as a missing value."""
    return F.when(F.isnan(x), F.lit("nan")).otherwise(_python_float_repr(x))


def canonical_column(col: Column, dtype: T.DataType) -> Column:
    """Text of ``col`` given its Spark type; see the module notes."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.DateType)):
        return col.cast("string")
    if isinstance(dtype, T.TimestampType):
        return utc_timestamp_text(col)
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_timestamp_text(col)
    if isinstance(dtype, T.BooleanType):
        return F.initcap(col.cast("string"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return python_double_text(col.cast("double"))
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(col))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def canonical_text(df: DataFrame, name: str) -> Column:
    """Canonical text of column ``name`` of ``df``."""
    return canonical_column(df[f"`{name}`"], df.schema[name].dataType)
