"""Validators and normalizers for identifiers, as native Spark expressions.

These run inside whole-stage code generation (or as interpreted higher-order
functions) on the executors; none of them needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- cards


def luhn_ok(digits: Column) -> Column:
    """True when ``digits`` (only ASCII digits) has a Luhn checksum of 0."""
    return F.call_function("luhn_check", digits)


def card_number_valid(text: Column, min_len: int = 13, max_len: int = 19) -> Column:
    """Strip spaces and ``-``; true when the rest is ``min_len`` to ``max_len``
    ASCII digits passing the Luhn check. NULL stays NULL."""
    digits = F.regexp_replace(text, r"[ \-]", "")
    shape = digits.rlike(rf"^[0-9]{{{min_len},{max_len}}}\z")
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(shape & luhn_ok(digits))


def luhn_match(match: Column) -> Column:
    """Luhn test of a matched card candidate after removing separators."""
    return luhn_ok(F.regexp_replace(match, r"[^0-9]", ""))


# ---------------------------------------------------------------- digits


def digit_count_between(match: Column, low: int, high: int) -> Column:
    """True when ``match`` holds ``low`` to ``high`` ASCII digits."""
    n = F.length(F.regexp_replace(match, r"[^0-9]", ""))
    return (n >= low) & (n <= high)


# ---------------------------------------------------------------- RUT


def rut_normal_parts(text: Column) -> Column:
    """``struct(number, digit)`` of a national ID number (RUT) typed in any of
    the usual forms, or NULL when it is not one.

    Normal form: trim white space, remove ``.``, remove one ``-`` before the
    last character, upper-case ``k``, drop leading zeros of the number; it must
    then read ``d{1,8}`` followed by ``[0-9K]``."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r"\.", "")
    s = F.regexp_replace(s, r"-(?=.$)", "")
    s = F.regexp_replace(s, "k", "K")
    body = F.regexp_replace(F.substring(s, 1, F.greatest(F.length(s) - 1, F.lit(0))), r"^0+", "")
    dv = F.substring(s, -1, 1)
    ok = body.rlike(r"^[0-9]{1,8}\z") & dv.rlike(r"^[0-9K]\z") & (F.length(s) >= 2)
    return F.when(ok, F.struct(body.alias("number"), dv.alias("digit")))


def rut_normalize(text: Column) -> Column:
    """``number-digit`` normal form of a RUT, or NULL; see :func:`rut_normal_parts`."""
    p = rut_normal_parts(text)
    return F.when(p.isNotNull(), F.concat(p["number"], F.lit("-"), p["digit"]))


def rut_check_digit(number: Column) -> Column:
    """Modulo-11 verification digit of a RUT number: digits from the right
    weighted 2, 3, 4, 5, 6, 7, 2, 3, ...; 11 gives ``0`` and 10 gives ``K``."""
    rev = F.reverse(number)
    idx = F.sequence(F.lit(1), F.length(rev))
    total = F.aggregate(
        idx,
        F.lit(0),
        lambda acc, i: acc + F.substring(rev, i, 1).cast("int") * (F.pmod(i - 1, F.lit(6)) + 2),
    )
    r = 11 - F.pmod(total, F.lit(11))
    return F.when(r == 11, F.lit("0")).when(r == 10, F.lit("K")).otherwise(r.cast("string"))


def rut_valid(text: Column) -> Column:
    """True when the normalized RUT's verification digit is right, NULL when it
    cannot be normalized."""
    p = rut_normal_parts(text)
    return F.when(p.isNotNull(), rut_check_digit(p["number"]) == p["digit"])


# ---------------------------------------------------------------- IP

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_EXACT = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"
IPV6_FULL = r"^[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}\z"


def ipv4_octets_ok(text: Column) -> Column:
    """Four dot-separated numbers of 1 to 3 ASCII digits, each 0-255."""
    parts = F.split(text, r"\.", -1)
    return (
        text.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z")
        & F.forall(parts, lambda p: p.cast("int") <= 255)
    )


def ip_version(text: Column) -> Column:
    """4 for a dotted IPv4 address (1-3 digits per part, each 0-255), 6 for
    eight ``:``-separated groups of 1-4 hex digits, else NULL."""
    return F.when(ipv4_octets_ok(text), F.lit(4)).when(text.rlike(IPV6_FULL), F.lit(6)).cast("int")


# ---------------------------------------------------------------- dates

_DATE_FORMS = (
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", 1, 2, 3),
    (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", 3, 2, 1),
    (r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z", 3, 2, 1),
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", 1, 2, 3),
)


def parse_numeric_date(text: Column) -> Column:
    """Calendar date of a trimmed value written as ``yyyy-MM-dd``, ``dd/MM/yyyy``,
    ``dd-MM-yyyy`` or ``yyyyMMdd`` (fixed width); NULL when the form is other or
    the date does not exist."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    out = F.lit(None).cast("date")
    for pattern, y, m, d in reversed(_DATE_FORMS):
        iso = F.concat_ws(
            "-", F.regexp_extract(s, pattern, y), F.regexp_extract(s, pattern, m), F.regexp_extract(s, pattern, d)
        )
        out = F.when(s.rlike(pattern), F.call_function("try_to_date", iso, F.lit("yyyy-MM-dd"))).otherwise(out)
    return out


# ---------------------------------------------------------------- amounts


def _amount_text(text: Column) -> Column:
    s = F.regexp_replace(text, r"[$\s]", "")
    s = F.when(s.rlike(r"^[0-9]{1,3}(?:\.[0-9]{3})+\z"), F.regexp_replace(s, r"\.", "")).otherwise(s)
    return F.when(s.rlike(r"^[0-9]+(?:\.[0-9]+)?\z"), s)


def parse_amount(text: Column) -> Column:
    """Non-negative amount typed as text: remove ``$`` and white space; if the
    rest reads ``d{1,3}(.ddd)+`` its dots are thousands separators; then it must
    read ``d+`` or ``d+.d+``. Anything else gives NULL. Returns decimal(38, 6)."""
    return _amount_text(text).try_cast("decimal(38,6)")


def parse_amount_units(text: Column, most_digits: int | None = None) -> Column:
    """Whole units of :func:`parse_amount` as decimal(38, 0), exact for any
    number of fraction digits; enough to place a non-negative amount in an
    integer-width range. Amounts written with more than ``most_digits`` digits
    before the point give NULL."""
    units = F.substring_index(_amount_text(text), ".", 1)
    if most_digits is not None:
        units = F.when(F.length(units) <= most_digits, units)
    return units.try_cast("decimal(38,0)")


def band_bounds(amount: Column, width: int) -> Column:
    """``struct(lo, hi)`` of the fixed-width range holding ``amount``."""
    lo = (F.floor(amount / F.lit(width)) * F.lit(width)).try_cast("long")
    return F.when(lo.isNotNull(), F.struct(lo.alias("lo"), (lo + F.lit(width)).alias("hi")))


def band_label(lo: Column, hi: Column) -> Column:
    """``[lo, hi)`` as plain integers."""
    return F.when(lo.isNotNull(), F.concat(F.lit("["), lo.cast("string"), F.lit(", "), hi.cast("string"), F.lit(")")))


def edge_bucket(amount: Column, edges: list[float]) -> Column:
    """Label of the range between consecutive ``edges`` holding ``amount``;
    values outside the edges get NULL."""
    out = F.lit(None).cast("string")
    for lo, hi in reversed(list(zip(edges, edges[1:]))):
        out = F.when((amount >= F.lit(lo)) & (amount < F.lit(hi)), F.lit(f"[{lo:g}, {hi:g})")).otherwise(out)
    return out


# ---------------------------------------------------------------- masks


def mask_value(col: Column, replacement: str = "***") -> Column:
    """Replace a value by a constant; NULL and ``''`` stay as they are."""
    return F.when(col.isNull() | (col == F.lit("")), col).otherwise(F.lit(replacement))
