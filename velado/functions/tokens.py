"""Keyed tokens: hashes and shape-keeping tokens, as native Spark expressions.

``H(v, t)`` is the lower-case hex SHA-256 of the UTF-8 bytes of ``v``, then the
data key, then the UTF-8 bytes of the salt ``t``. An empty or missing salt is no
salt. NULL stays NULL and ``''`` stays ``''``. The construction is a plain
concatenation, not an HMAC: it keeps existing tokens valid.

``S(v, t)`` is a one-way token with the shape of ``v``. The digest
``D = H(v, t)`` is read by one cursor shared by digits and letters: each Unicode
decimal digit of ``v`` takes the next ``0-9`` of ``D``, each letter the next
``a-f`` upper-cased; the cursor passes the characters it skips. Any other
character is kept. When ``D`` runs out, digits get ``0`` and letters ``X``.
Distinct values may share a shape token, so it must not be used as a join key
where exact links matter; use :func:`keyed_hash` or format-preserving
encryption for that.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_DOMAIN = "global_default"


def key_bytes(key: bytes | str) -> bytes:
    """Normalize a data key; an empty key is rejected."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if not raw:
        raise ValueError("a non-empty data key is required")
    return raw


def _salt_bytes(salt: str | Column | None) -> Column | None:
    if salt is None:
        return None
    if isinstance(salt, Column):
        return F.encode(F.coalesce(salt, F.lit("")), "UTF-8")
    if salt == "":
        return None
    return F.lit(bytearray(salt.encode("utf-8")))


def keyed_hash(col: Column, key: bytes | str, salt: str | Column | None = None) -> Column:
    """``H(col, salt)``: lower-case hex SHA-256 of value, key and salt."""
    parts = [F.encode(col, "UTF-8"), F.lit(bytearray(key_bytes(key)))]
    salt_part = _salt_bytes(salt)
    if salt_part is not None:
        parts.append(salt_part)
    return F.when(col == F.lit(""), col).otherwise(F.sha2(F.concat(*parts), 256))


def salted_hash(col: Column, key: bytes | str, salt: str | Column | None) -> Column:
    """``H(col, salt)`` where a NULL or empty salt equals no salt."""
    return keyed_hash(col, key, salt)


def shape_tokens(values: list[str], digests: list[str]) -> list[str]:
    """Shape tokens of many non-empty values, given the digest of each.

    All values advance together: step k replaces the k-th digit or letter of
    every value. For each place of a digest, tables hold where its next digit
    and its next letter stand. A digest of 64 characters is used up after 64
    steps, so longer texts cost no further step."""
    points = np.frombuffer("".join(values).encode("utf-32-le"), dtype=np.uint32)
    row = np.repeat(np.arange(len(values)), [len(v) for v in values])
    distinct, back = np.unique(points, return_inverse=True)
    is_digit = np.array([chr(c).isdecimal() for c in distinct], dtype=bool)[back]
    is_letter = np.array([chr(c).isalpha() for c in distinct], dtype=bool)[back]
    result = np.where(is_digit, ord("0"), np.where(is_letter, ord("X"), points)).astype(np.uint32)

    digest = np.frombuffer("".join(digests).encode("ascii"), dtype=np.uint8).reshape(len(values), -1)
    width = digest.shape[1]
    tables = []
    for held in (digest < ord("a"), digest >= ord("a")):
        places = np.where(held, np.arange(width), width)
        nearest = np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1]
        tables.append(np.pad(nearest, ((0, 0), (0, 1)), constant_values=width))
    codes = np.pad(np.where(digest >= ord("a"), digest - 32, digest), ((0, 0), (0, 1)))

    replaced = np.flatnonzero(is_digit | is_letter)
    counts = np.bincount(row[replaced], minlength=len(values))
    step = np.arange(len(replaced)) - np.repeat(np.cumsum(counts) - counts, counts)
    replaced, step = replaced[step < width], step[step < width]
    by_step = replaced[np.argsort(step, kind="stable")]
    cursor = np.zeros(len(values), dtype=np.int64)
    for at in np.split(by_step, np.cumsum(np.bincount(step))[:-1]) if len(step) else ():
        own = row[at]
        found = np.where(is_digit[at], tables[0][own, cursor[own]], tables[1][own, cursor[own]])
        result[at] = np.where(found < width, codes[own, found], result[at])
        cursor[own] = np.minimum(found + 1, width)
    text = result.tobytes().decode("utf-32-le")
    ends = np.cumsum([len(v) for v in values]).tolist()
    return [text[end - len(v) : end] for end, v in zip(ends, values)]


@F.pandas_udf(StringType())
def _shape_tokens(values: pd.Series, digests: pd.Series) -> pd.Series:
    out = pd.Series([None] * len(values), dtype=object)
    held = values.notna().to_numpy()
    if held.any():
        out[held] = shape_tokens(values[held].tolist(), digests[held].tolist())
    return out


def shape_token(col: Column, key: bytes | str, tweak: str | Column | None = None) -> Column:
    """``S(col, tweak)``: a one-way token that keeps length, punctuation and the
    digit-or-letter class of each position. NULL and ``''`` pass through.

    Values of ASCII digits only, the common case for identifiers, are replaced
    by Spark's own functions. Every other value is replaced in Arrow batches;
    rows that do not need it reach Python as NULL."""
    digest = keyed_hash(col, key, tweak)
    only_digits = col.rlike(r"^[0-9]+\z")
    all_digits = F.rpad(F.translate(digest, "abcdef", ""), F.length(col), "0")
    other = F.when(~only_digits & (col != F.lit("")), col)
    return (
        F.when(col.isNull() | (col == F.lit("")), col)
        .when(only_digits, all_digits)
        .otherwise(_shape_tokens(other, F.when(other.isNotNull(), digest)))
    )


def domain_token(col: Column, key: bytes | str, domain: str | None, shape: bool = False) -> Column:
    """Token of ``col`` in one domain; a missing or empty domain is the default one."""
    tweak = domain or DEFAULT_DOMAIN
    return shape_token(col, key, tweak) if shape else keyed_hash(col, key, tweak)


def domain_tokens(col: Column, key: bytes | str, domains: Sequence[str | None], shape: bool = False) -> Column:
    """Array of ``struct(domain, token)``, one per domain, for one scan that
    issues a value's token in several domains; explode or ``inline`` it."""
    return F.array(
        *[
            F.struct(F.lit(d if d is not None else "").alias("domain"), domain_token(col, key, d, shape).alias("token"))
            for d in domains
        ]
    )
