"""File scans and sinks: Parquet and delimited text (CSV).

CSV is read and written so that a table survives the round trip: values keep
their leading and trailing spaces, NULL (an empty field) and ``''`` (a quoted
empty field) stay apart, values holding the delimiter, the quote or line breaks
come back whole, and timestamps keep their microseconds.

Type inference comes in two flavours:

* ``"compat"`` is Spark's own inference, as a plain ``inferSchema`` read gives:
  an all-digit column becomes a number, so ``007`` reads as ``7``.
* ``"lossless"`` infers the same types except that it never drops
  information: an integer column whose text has leading zeros stays text.

In both, inferred integers are widened to ``bigint`` so that a column keeps its
type whatever the range of values in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "parquet")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_NULL_TOKEN = "\u0000"


def check_format(input_format: str) -> str:
    """Reject any format other than CSV or Parquet before anything is read."""
    fmt = (input_format or "").lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported input format {input_format!r}; expected one of {FORMATS}")
    return fmt


def _csv_reader(spark: SparkSession, delimiter: str, quote: str, escape: str | None, multiline: bool):
    reader = (
        spark.read.option("header", True)
        .option("sep", delimiter)
        .option("quote", quote)
        .option("multiLine", multiline)
        .option("nullValue", _NULL_TOKEN)
        .option("emptyValue", "")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
    )
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader


def csv_scan(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    quote: str = '"',
    escape: str | None = "\\",
    infer: str | None = "compat",
    schema: T.StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text with a header line.

    ``infer`` is ``"compat"``, ``"lossless"`` or None (every column a string);
    an explicit ``schema`` overrides it. ``multiline`` allows line breaks inside
    quotes, at the price of one task per file."""
    reader = _csv_reader(spark, delimiter, quote, escape, multiline)
    if schema is not None:
        return reader.schema(schema).csv(path)
    if infer is None:
        return reader.option("inferSchema", False).csv(path)
    if infer not in ("compat", "lossless"):
        raise ValueError(f"unknown inference mode {infer!r}")
    inferred = reader.option("inferSchema", True).csv(path).schema
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    keep_text: set[str] = set()
    if infer == "lossless":
        ints = [f.name for f in inferred.fields if isinstance(f.dataType, integral)]
        if ints:
            raw = reader.option("inferSchema", False).csv(path)
            flags = raw.agg(
                *[F.max(F.col(f"`{c}`").rlike(r"^\s*[+-]?0[0-9]").cast("int")).alias(c) for c in ints]
            ).first()
            keep_text = {c for c in ints if flags[c]}
    fields = []
    for f in inferred.fields:
        if f.name in keep_text:
            dtype: T.DataType = T.StringType()
        elif isinstance(f.dataType, integral):
            dtype = T.LongType()
        else:
            dtype = f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return reader.schema(T.StructType(fields)).csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema."""
    return spark.read.parquet(path)


def read_table(
    spark: SparkSession,
    path: str,
    input_format: str = "parquet",
    delimiter: str = ",",
    quote: str = '"',
    escape: str | None = "\\",
    infer: str | None = "compat",
    multiline: bool = False,
) -> DataFrame:
    """Read a table as CSV or Parquet; any other format is an error."""
    fmt = check_format(input_format)
    if fmt == "parquet":
        return parquet_scan(spark, path)
    return csv_scan(spark, path, delimiter=delimiter, quote=quote, escape=escape, infer=infer, multiline=multiline)


def csv_sink(
    df: DataFrame,
    path: str,
    delimiter: str = ",",
    quote: str = '"',
    escape: str | None = "\\",
) -> None:
    """Overwrite the folder ``path`` with ``df`` as CSV with a header line."""
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", delimiter)
        .option("quote", quote)
        .option("emptyValue", quote + quote)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if escape is not None:
        writer = writer.option("escape", escape)
    writer.csv(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    output_format: str = "parquet",
    delimiter: str = ",",
    quote: str = '"',
    escape: str | None = "\\",
) -> None:
    """Overwrite ``path`` with ``df`` in the given format."""
    fmt = check_format(output_format)
    if fmt == "parquet":
        parquet_sink(df, path)
    else:
        csv_sink(df, path, delimiter=delimiter, quote=quote, escape=escape)
