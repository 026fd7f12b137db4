"""Personal-data detectors over text columns.

A :class:`Detector` is a pattern, the entity it reports, a score and an
optional validator that a match must pass (a digit count, a Luhn or Base58Check
test). Patterns run as written, case-sensitive, with ``\\d`` and ``\\b`` in
their ASCII sense; matches are leftmost and non-overlapping per pattern; empty
matches are dropped; one entity on one span counts once, and different entities
may overlap. Offsets count code points from 0 with an exclusive end, like
Python slices.

Everything here is a Spark expression evaluated per row on the executors: the
matches come from ``regexp_extract_all`` and the offsets from the lengths of the
gaps that ``split`` leaves between them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velado.functions import checks
from velado.functions.columns import bind
from velado.functions.regex import to_java

Validator = Callable[[Column], Column]

SPAN_TYPE = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("match", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Detector:
    """One pattern-based detector. ``entity`` is reported as given.

    ``needs`` is a text that every match holds. Texts without it are not
    searched with the pattern, which is much slower than looking for a text."""

    entity: str
    pattern: str
    score: float = 0.8
    validator: Validator | None = None
    ignore_case: bool = False
    needs: str | None = None

    def __post_init__(self) -> None:
        if not self.entity:
            raise ValueError("a detector needs an entity name")
        if not self.pattern:
            raise ValueError(f"detector {self.entity}: a regex detector needs a non-empty pattern")
        if not 0.0 <= float(self.score) <= 1.0:
            raise ValueError(f"detector {self.entity}: score {self.score} is outside [0, 1]")

    @property
    def java_pattern(self) -> str:
        # (?d): only '\n' ends a line for '.', '^' and '$', as in Python and RE2.
        return "(?d)" + ("(?i)" if self.ignore_case else "") + to_java(self.pattern)

    def with_score(self, score: float) -> "Detector":
        return replace(self, score=score)


def regex_detector(name: str, pattern: str, score: float = 0.8, ignore_case: bool = False) -> Detector:
    """A user-defined detector; its entity is the upper-cased name."""
    return Detector(name.upper(), pattern, score, None, ignore_case)


# ------------------------------------------------------------ validators

_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_LIMB_BITS = 40
_LIMBS = 5  # 5 x 40 bits = the 25 bytes of a Base58Check address


def base58check_ok(match: Column) -> Column:
    """True when a Base58 string decodes to 25 bytes (one zero byte per leading
    ``1``) whose last 4 bytes are the first 4 of SHA-256 applied twice to the
    first 21. The number is kept as five 40-bit limbs, so no step overflows."""
    mask = (1 << _LIMB_BITS) - 1
    zero = F.struct(
        F.array(*[F.lit(0).cast("long") for _ in range(_LIMBS)]).alias("limbs"),
        F.lit(False).alias("overflow"),
    )

    def push_digit(acc: Column, ch: Column) -> Column:
        digit = (F.instr(F.lit(_BASE58), ch) - 1).cast("long")
        carry0 = F.struct(digit.alias("carry"), acc["limbs"].alias("limbs"))

        def limb_step(state: Column, i: Column) -> Column:
            t = F.element_at(state["limbs"], i) * F.lit(58) + state["carry"]
            limbs = F.transform(state["limbs"], lambda x, j: F.when(j == i - 1, t.bitwiseAND(F.lit(mask))).otherwise(x))
            return F.struct(F.shiftright(t, _LIMB_BITS).alias("carry"), limbs.alias("limbs"))

        done = F.aggregate(F.sequence(F.lit(_LIMBS), F.lit(1), F.lit(-1)), carry0, limb_step)
        return F.struct(done["limbs"].alias("limbs"), (acc["overflow"] | (done["carry"] > 0)).alias("overflow"))

    state = F.aggregate(F.split(match, ""), zero, push_digit)
    hexed = F.array_join(F.transform(state["limbs"], lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")
    lead_zero_bytes = F.floor((F.length(hexed) - F.length(F.ltrim(hexed, F.lit("0")))) / 2)
    ones = F.length(match) - F.length(F.ltrim(match, F.lit("1")))
    payload = F.unhex(F.substring(hexed, 1, 42))
    check = F.substring(F.sha2(F.unhex(F.sha2(payload, 256)), 256), 1, 8)
    return (~state["overflow"]) & (lead_zero_bytes == ones) & (check == F.substring(hexed, 43, 8))


def ipv4_octets_ok(match: Column) -> Column:
    """Each dotted part of an IPv4 candidate is at most 255."""
    return F.forall(F.split(match, r"\.", -1), lambda p: p.cast("int") <= 255)


# ------------------------------------------------------------ presets
# Patterns of the Chilean identifiers, as the shipped policies and manual state them.
RUT_PATTERN = r"\b\d{1,8}-[\dkK]\b"
RUT_EXACT_PATTERN = r"^\d{1,8}-[\dkK]$"
RUT_FREE_TEXT_PATTERN = r"\b\d{1,2}\.?\d{3}\.?\d{3}-?[\dkK]\b"
PLATE_PATTERN = r"\b([A-Z]{4}-?\d{2}|[A-Z]{2}-?\d{4})\b"
BANK_ACCOUNT_PATTERN = r"\b\d{7,8}\d[\dkK]\b"
# Patterns of the general-purpose detectors.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"\+?\d[\d ()\-]{6,18}\d"
CARD_PATTERN = r"\b\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}\b"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4_PATTERN = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d.])"
IPV4_LOOSE_PATTERN = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"
IPV6_PATTERN = r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])"
WALLET_PATTERN = r"(?<![A-Za-z0-9])[13][1-9A-HJ-NP-Za-km-z]{24,34}(?![A-Za-z0-9])"
DATE_PATTERN = r"\b(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}-\d{2}-\d{4})\b"


def rut() -> Detector:
    return Detector("CHILEAN_RUT", RUT_PATTERN, 0.8, needs="-")


def rut_exact() -> Detector:
    return Detector("CHILEAN_RUT", RUT_EXACT_PATTERN, 0.95)


def rut_free_text() -> Detector:
    return Detector("CHILEAN_RUT", RUT_FREE_TEXT_PATTERN, 0.85)


def vehicle_plate() -> Detector:
    return Detector("CHILEAN_PLATE", PLATE_PATTERN, 0.9)


def bank_account() -> Detector:
    return Detector("CHILEAN_BANK_ACCOUNT", BANK_ACCOUNT_PATTERN, 0.75)


def email() -> Detector:
    return Detector("EMAIL_ADDRESS", EMAIL_PATTERN, 1.0, needs="@")


def phone() -> Detector:
    return Detector("PHONE_NUMBER", PHONE_PATTERN, 0.7, lambda m: checks.digit_count_between(m, 8, 12))


def credit_card() -> Detector:
    return Detector("CREDIT_CARD", CARD_PATTERN, 1.0, checks.luhn_match)


def ip_address() -> Detector:
    """IPv4 without leading zeros, not adjacent to a digit or ``.``."""
    return Detector("IP_ADDRESS", IPV4_PATTERN, 0.6, needs=".")


def ip_address_loose() -> Detector:
    """IPv4 parts of 1 to 3 digits each 0-255, leading zeros allowed."""
    return Detector("IP_ADDRESS", IPV4_LOOSE_PATTERN, 0.6, ipv4_octets_ok)


def ipv6_address() -> Detector:
    return Detector("IP_ADDRESS", IPV6_PATTERN, 0.6)


def crypto_wallet() -> Detector:
    return Detector("CRYPTO", WALLET_PATTERN, 1.0, base58check_ok)


def date_time() -> Detector:
    """Numeric dates that exist in the calendar."""
    return Detector("DATE_TIME", DATE_PATTERN, 0.6, lambda m: checks.parse_numeric_date(m).isNotNull())


def built_in_detectors() -> list[Detector]:
    """The general-purpose detectors, all on by default."""
    return [email(), phone(), credit_card(), crypto_wallet(), ip_address(), ipv6_address(), date_time()]


def chilean_detectors() -> list[Detector]:
    return [rut(), vehicle_plate(), bank_account()]


# ------------------------------------------------------------ expressions


def _searched(text: Column, det: Detector) -> Column:
    """``text``, or an empty one where it can hold no match of ``det``."""
    if det.needs is None:
        return text
    return F.when(text.isNull() | text.contains(det.needs), text).otherwise(F.lit(""))


def match_texts(text: Column, det: Detector) -> Column:
    """Non-empty matches of one detector that pass its validator, as an array."""
    found = F.filter(F.regexp_extract_all(_searched(text, det), F.lit(det.java_pattern), 0), lambda m: m != F.lit(""))
    if det.validator is not None:
        found = F.filter(found, det.validator)
    return found


def match_count(text: Column, det: Detector) -> Column:
    """Number of findings of one detector in ``text``; 0 for NULL."""
    return F.coalesce(F.size(match_texts(text, det)), F.lit(0))


def prefix_sums(values: Column) -> Column:
    """Inclusive running sums of an integer array in ``ceil(log2(n))`` passes of
    doubling steps (Hillis-Steele scan): O(n log n) work, no quadratic copying."""

    def scan(vals: Column) -> Column:
        n = F.size(vals)
        steps = F.sequence(F.lit(0), F.greatest(F.ceil(F.log2(F.greatest(n, F.lit(1)))).cast("int") - 1, F.lit(0)))

        def step(acc: Column, k: Column) -> Column:
            shift = F.pow(F.lit(2), k).cast("int")
            return F.transform(acc, lambda x, i: x + F.when(i >= shift, F.element_at(acc, i - shift + 1)).otherwise(F.lit(0)))

        return F.aggregate(steps, vals, step)

    return bind(values, scan)


def match_spans(text: Column, det: Detector) -> Column:
    """Findings of one detector: ``array<struct<entity, start, end, score, match>>``.

    The matches come from ``regexp_extract_all`` and the gaps between them from
    ``split`` on the same pattern; a match ends where the running length of
    gaps and matches says. Each regex runs once per text."""
    text = _searched(text, det)
    found = F.struct(
        F.regexp_extract_all(text, F.lit(det.java_pattern), 0).alias("matches"),
        F.split(text, det.java_pattern, -1).alias("pieces"),
    )

    def spans_of(f: Column) -> Column:
        matches, pieces = f["matches"], f["pieces"]
        # ``split`` skips a zero-width match at position 0; put its empty gap back.
        gaps = F.when(F.size(pieces) == F.size(matches), F.concat(F.array(F.lit("")), pieces)).otherwise(pieces)
        m = F.size(matches)
        seg = F.zip_with(F.slice(gaps, 1, F.greatest(m, F.lit(1))), matches, lambda g, x: F.length(g) + F.length(x))
        ends = prefix_sums(F.filter(seg, lambda v: v.isNotNull()))
        spans = F.zip_with(
            ends,
            matches,
            lambda e, x: F.struct(
                F.lit(det.entity).alias("entity"),
                (e - F.length(x)).cast("int").alias("start"),
                e.cast("int").alias("end"),
                F.lit(float(det.score)).alias("score"),
                x.alias("match"),
            ),
        )
        spans = F.filter(spans, lambda sp: F.length(sp["match"]) > 0)
        if det.validator is not None:
            spans = F.filter(spans, lambda sp: det.validator(sp["match"]))
        return F.when(m > 0, spans).otherwise(F.array().cast(T.ArrayType(SPAN_TYPE)))

    return bind(found, spans_of)


def _dedupe_spans(spans: Column) -> Column:
    """Keep one finding per (entity, start, end), the highest score first."""
    ordered = F.array_sort(
        spans,
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
        .when(a["end"] != b["end"], a["end"] - b["end"])
        .when(a["score"] > b["score"], F.lit(-1))
        .when(a["score"] < b["score"], F.lit(1))
        .otherwise(F.lit(0)),
    )
    return F.filter(
        ordered,
        lambda x, i: (i == 0)
        | (x["start"] != F.element_at(ordered, i)["start"])
        | (x["end"] != F.element_at(ordered, i)["end"]),
    )


def find_spans(text: Column, detectors: Sequence[Detector], min_score: float | None = None) -> Column:
    """All findings of several detectors in ``text``, in detector order and by
    start within a detector; one entity on one span counts once."""
    dets = [d for d in detectors if min_score is None or d.score >= min_score]
    if not dets:
        return F.array().cast(T.ArrayType(SPAN_TYPE))
    by_entity: dict[str, list[Detector]] = {}
    for d in dets:
        by_entity.setdefault(d.entity, []).append(d)
    parts = []
    for entity, group in by_entity.items():
        if len(group) == 1:
            parts.append(match_spans(text, group[0]))
        else:
            parts.append(_dedupe_spans(F.concat(*[match_spans(text, d) for d in group])))
    return F.coalesce(F.concat(*parts), F.array().cast(T.ArrayType(SPAN_TYPE)))


def find_all(
    df: DataFrame,
    text_col: str,
    detectors: Sequence[Detector],
    keep: Sequence[str] = (),
    min_score: float | None = None,
) -> DataFrame:
    """One row per finding: ``keep`` columns, then entity, start, end, score and
    match. Rows without findings (and NULL texts) give none."""
    spans = find_spans(F.col(text_col), detectors, min_score)
    return df.select(*keep, F.inline(spans))


def any_match(text: Column, detectors: Sequence[Detector]) -> Column:
    """True when any detector finds something in ``text``; NULL for NULL."""
    tests = [F.size(match_texts(text, d)) > 0 for d in detectors]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.when(text.isNotNull(), out)


def matches_whole(text: Column, det: Detector) -> Column:
    """True when ``text`` as stored, a line feed at its end included, is one match of ``det``."""
    return F.when(text.isNotNull(), text.rlike(rf"\A(?:{det.java_pattern})\z"))
