"""Redaction: remove what detectors find in free text, or the whole cell.

Spans are found on the original text. Where spans of different detectors
overlap, the one starting first wins, then the longer, then the smaller entity
name; each kept span is replaced by ``<ENTITY>`` and all other text is kept.
The replacement holds no characters that the detectors match, so redacting
twice equals redacting once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.operators.detect import Detector, any_match, find_spans


def _order(a: Column, b: Column) -> Column:
    len_a = a["end"] - a["start"]
    len_b = b["end"] - b["start"]
    return (
        F.when(a["start"] != b["start"], a["start"] - b["start"])
        .when(len_a != len_b, len_b - len_a)
        .when(a["entity"] < b["entity"], F.lit(-1))
        .when(a["entity"] > b["entity"], F.lit(1))
        .otherwise(F.lit(0))
    )


def kept_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Non-overlapping spans to redact, in text order (see the module notes)."""
    ordered = F.array_sort(find_spans(text, detectors), _order)
    start = F.struct(F.lit(0).alias("last_end"), F.slice(ordered, 1, 0).alias("kept"))

    def step(acc: Column, sp: Column) -> Column:
        take = sp["start"] >= acc["last_end"]
        return F.struct(
            F.when(take, sp["end"]).otherwise(acc["last_end"]).alias("last_end"),
            F.when(take, F.concat(acc["kept"], F.array(sp))).otherwise(acc["kept"]).alias("kept"),
        )

    return F.aggregate(ordered, start, step, lambda acc: acc["kept"])


def apply_redaction(text: Column, spans: Column, template: str = "<{entity}>") -> Column:
    """Replace each span of ``spans`` (sorted, non-overlapping) in ``text``."""
    prefix, _, suffix = template.partition("{entity}")

    def piece(sp: Column, i: Column) -> Column:
        prev_end = F.when(i == 0, F.lit(0)).otherwise(F.element_at(spans, i)["end"])
        return F.concat(
            F.substring(text, prev_end + 1, sp["start"] - prev_end),
            F.lit(prefix),
            sp["entity"],
            F.lit(suffix),
        )

    last_end = F.coalesce(F.element_at(spans, -1)["end"], F.lit(0))
    body = F.concat(F.array_join(F.transform(spans, piece), ""), F.substring(text, last_end + 1, F.length(text)))
    return F.when(text.isNull(), text).when(F.size(spans) == 0, text).otherwise(body)


def redact_text(text: Column, detectors: Sequence[Detector], template: str = "<{entity}>") -> Column:
    """``text`` with every kept span replaced by ``<ENTITY>``; NULL stays NULL."""
    return apply_redaction(text, kept_spans(text, detectors), template)


def redact_whole_cell(text: Column, detectors: Sequence[Detector], replacement: str = "<REDACTED>") -> Column:
    """The whole value replaced when any detector matches; NULL stays NULL."""
    return F.when(any_match(text, detectors), F.lit(replacement)).otherwise(text)


def redact_columns(df: DataFrame, columns: Sequence[str], detectors: Sequence[Detector]) -> DataFrame:
    """``df`` with the named text columns redacted in place.

    The spans of each column are computed in one projection and applied in the
    next, so the detectors run once per value rather than once per use of the
    span list."""
    targets = [c for c in df.columns if c in set(columns)]
    span_cols = {c: f"__spans_{i}" for i, c in enumerate(targets)}
    staged = df.select("*", *[kept_spans(df[f"`{c}`"], detectors).alias(span_cols[c]) for c in targets])
    return staged.select(
        *[
            apply_redaction(F.col(f"`{c}`"), F.col(span_cols[c])).alias(c) if c in span_cols else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
