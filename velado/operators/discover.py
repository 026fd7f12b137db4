"""Discovery: find which columns hold personal data and propose rules.

The job is one distributed query. Every cell is turned into its canonical text
and unpivoted to ``(column, text)`` rows, so the plan grows with the number of
detectors and not with detectors times columns. Detectors count their findings
per cell, the counts are summed per column with map-side partial aggregation
(only one small row per column and task crosses the shuffle), and the dominant
entity of each column becomes a proposed rule. No cell ever reaches the
driver; at most one row per column is collected, and only when a caller asks
for the proposal as a policy object.

* ``hits`` counts findings (matches), not rows; repeated rows count again.
* A cell is scanned when it is not NULL and its text is at least 3 code points.
* Each column takes its entity with the most hits, ties going to the smaller
  entity name.
* An entity whose name contains ``RUT`` or ``ID`` (case-sensitive substring)
  is proposed for the shape-keeping method with the tweak
  ``auto_<column>_tweak``; any other for the keyed hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.functions.text import canonical_text
from velado.operators.detect import Detector, find_spans, match_count, regex_detector
from velado.policy import HASH_METHOD, SHAPE_METHOD, Method, Policy, Recognizer, Rule, policy_of

MIN_CELL_LENGTH = 3
DEFAULT_THRESHOLD = 0.5


class EmptyTableError(ValueError):
    """Discovery over a table without rows."""


# ------------------------------------------------------------------ sampling


def sample_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all rows when fewer).

    A top-``n`` sort: each task keeps its own ``n`` best rows and only those
    are merged, so the sample costs one pass and no full sort."""
    return df.orderBy(*order_by).limit(n)


def hashed_order_sample(df: DataFrame, n: int, key_col: str, key: bytes | str, salt: str = "sample") -> DataFrame:
    """A repeatable pseudo-random sample of ``n`` rows: rows ordered by a keyed
    hash of the row key's text, then the key."""
    from velado.functions.tokens import keyed_hash

    rank = keyed_hash(canonical_text(df, key_col), key, salt)
    return df.orderBy(rank, F.col(key_col)).limit(n)


# ------------------------------------------------------------------ cells


def candidate_cells(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    min_length: int = MIN_CELL_LENGTH,
) -> DataFrame:
    """One row per input row and scanned column: ``keep`` columns, then
    ``column_pos`` (the column's position in the table), ``column_name`` and
    ``cell``, the value's canonical text. NULL values and texts shorter than
    ``min_length`` code points are dropped."""
    names = list(columns) if columns is not None else list(df.columns)
    positions = {c: i for i, c in enumerate(df.columns)}
    cells = F.array(
        *[
            F.struct(F.lit(positions[c]).alias("column_pos"), F.lit(c).alias("column_name"), canonical_text(df, c).alias("cell"))
            for c in names
        ]
    )
    exploded = df.select(*keep, F.inline(cells))
    return exploded.where(F.col("cell").isNotNull() & (F.length("cell") >= min_length))


def confident_findings(
    cells: DataFrame,
    detectors: Sequence[Detector],
    threshold: float = DEFAULT_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Findings in candidate cells whose score reaches ``threshold``:
    ``keep`` columns, ``column_name``, entity, start, end and score."""
    spans = find_spans(F.col("cell"), detectors, min_score=threshold)
    found = cells.select(*keep, "column_name", F.inline(spans))
    return found.select(*keep, "column_name", "entity", "start", "end", "score")


# ------------------------------------------------------------------ counts


def _shares_entities(detectors: Sequence[Detector]) -> bool:
    names = [d.entity for d in detectors]
    return len(names) != len(set(names))


def _count_columns(cells: DataFrame, detectors: Sequence[Detector]) -> tuple[list[str], DataFrame]:
    """Per cell, the number of findings of each entity (``n_<i>``)."""
    entities = list(dict.fromkeys(d.entity for d in detectors))
    if _shares_entities(detectors):
        spans = find_spans(F.col("cell"), detectors)
        def of_entity(e: str):
            return lambda s: s["entity"] == F.lit(e)

        counts = [F.size(F.filter(spans, of_entity(e))).alias(f"n_{i}") for i, e in enumerate(entities)]
    else:
        counts = [match_count(F.col("cell"), d).alias(f"n_{i}") for i, d in enumerate(detectors)]
    return entities, cells.select("*", *counts)


def column_entity_stats(
    cells: DataFrame,
    detectors: Sequence[Detector],
    threshold: float | None = DEFAULT_THRESHOLD,
    group: Sequence[str] = ("column_pos", "column_name"),
) -> DataFrame:
    """Per group (by default per column) and entity with findings: ``hits``
    (findings), ``cells_with`` (cells holding one or more) and ``cells`` (all
    scanned cells of the group)."""
    dets = [d for d in detectors if threshold is None or d.score >= threshold]
    if not dets:
        raise ValueError("no detector reaches the score threshold")
    entities, counted = _count_columns(cells, dets)
    aggs = [F.count(F.lit(1)).alias("cells")]
    for i in range(len(entities)):
        aggs.append(F.sum(f"n_{i}").alias(f"hits_{i}"))
        aggs.append(F.sum((F.col(f"n_{i}") > 0).cast("long")).alias(f"with_{i}"))
    per_group = counted.groupBy(*group).agg(*aggs)
    stacked = F.array(
        *[
            F.struct(F.lit(e).alias("entity"), F.col(f"hits_{i}").alias("hits"), F.col(f"with_{i}").alias("cells_with"))
            for i, e in enumerate(entities)
        ]
    )
    out = per_group.select(*group, "cells", F.inline(stacked))
    return out.where(F.col("hits") > 0).select(*group, "entity", "hits", "cells_with", "cells")


def entity_counts(cells: DataFrame, detectors: Sequence[Detector], threshold: float | None = DEFAULT_THRESHOLD) -> DataFrame:
    """``(column_pos, column_name, entity, hits)`` for pairs with findings."""
    stats = column_entity_stats(cells, detectors, threshold)
    return stats.select("column_pos", "column_name", "entity", F.col("hits").cast("long").alias("hits"))


def dominant_entity(counts: DataFrame, group: Sequence[str] = ("column_pos", "column_name")) -> DataFrame:
    """Each group's entity with the most hits; ties go to the smaller name."""
    best = F.min_by(F.struct("entity", "hits"), F.struct((-F.col("hits")).alias("h"), F.col("entity")))
    return counts.groupBy(*group).agg(best.alias("b")).select(*group, "b.entity", "b.hits")


def proposed_method(entity: Column, shape_entities: Sequence[str] = ()) -> Column:
    """``fpe_preservation`` for ``shape_entities`` and names that contain RUT or ID, else ``hash_sha256``."""
    is_id = entity.contains("RUT") | entity.contains("ID")
    if shape_entities:
        is_id = is_id | entity.isin(*shape_entities)
    return F.when(is_id, F.lit(SHAPE_METHOD)).otherwise(F.lit(HASH_METHOD))


def recommend_rules(dominant: DataFrame, shape_entities: Sequence[str] = ()) -> DataFrame:
    """A proposed rule per column: ``recognizer`` (the lower-cased entity),
    ``anonymization`` and ``domain_tweak``."""
    method = proposed_method(F.col("entity"), shape_entities)
    tweak = F.when(method == SHAPE_METHOD, F.concat(F.lit("auto_"), F.lower("column_name"), F.lit("_tweak")))
    return dominant.select(
        "*",
        F.lower("entity").alias("recognizer"),
        method.alias("anonymization"),
        tweak.cast("string").alias("domain_tweak"),
    )


def require_rows(df: DataFrame) -> None:
    """Discovery over an empty table is an error (a one-row probe, not a count)."""
    if df.limit(1).count() == 0:
        raise EmptyTableError("the table has no rows to discover personal data in")


def propose_rules(
    df: DataFrame,
    detectors: Sequence[Detector],
    threshold: float = DEFAULT_THRESHOLD,
    columns: Sequence[str] | None = None,
    min_hits: int = 1,
    min_ratio: float = 0.0,
    shape_entities: Sequence[str] = (),
) -> DataFrame:
    """Proposed rules, in table column order: ``column_name, entity, hits,
    ratio, recognizer, anonymization, domain_tweak``.

    An entity found in less than ``min_ratio`` of a column's cells is ignored
    there, and a column needs ``min_hits`` findings of its entity. Entities of
    ``shape_entities`` get the shape-keeping method whatever their name. An
    empty table is an error; a table without findings gives no rows."""
    require_rows(df)
    stats = column_entity_stats(candidate_cells(df, columns), detectors, threshold)
    stats = stats.withColumn("ratio", F.col("cells_with") / F.col("cells")).where(F.col("ratio") >= min_ratio)
    best = F.min_by(F.struct("entity", "hits", "ratio"), F.struct((-F.col("hits")).alias("h"), F.col("entity")))
    chosen = stats.groupBy("column_pos", "column_name").agg(best.alias("b")).select("column_pos", "column_name", "b.*")
    rules = recommend_rules(chosen.where(F.col("hits") >= min_hits), shape_entities)
    return rules.orderBy("column_pos").select(
        "column_name", "entity", "hits", "ratio", "recognizer", "anonymization", "domain_tweak"
    )


def discover_policy(
    df: DataFrame,
    detectors: Sequence[Detector],
    threshold: float = DEFAULT_THRESHOLD,
    columns: Sequence[str] | None = None,
    min_hits: int = 1,
) -> DataFrame:
    """The rules of :func:`propose_rules` without the share of cells."""
    return propose_rules(df, detectors, threshold, columns, min_hits).drop("ratio")


def policy_detectors(policy: Policy, built_in: Sequence[Detector] = ()) -> list[Detector]:
    """A detector for each regex recognizer that ``policy`` declares, then the
    ``built_in`` ones. The policy is validated first."""
    declared = [regex_detector(r.name, r.pattern, r.score) for r in policy.validate().recognizers if r.type == "regex"]
    return [*declared, *built_in]


def rules_policy(rules: DataFrame, detectors: Sequence[Detector] = ()) -> Policy:
    """The proposed rules as a validated policy that the anonymize job accepts
    unchanged: it declares discovery's two methods and every recognizer used.
    Collects one row per flagged column."""
    rows = rules.select("column_name", "recognizer", "anonymization", "domain_tweak").collect()
    recognizers = tuple(Recognizer(d.entity.lower(), "regex", d.pattern, d.score) for d in detectors)
    methods = (Method(HASH_METHOD, "SHA-256"), Method(SHAPE_METHOD, "FF1"))
    return policy_of([Rule(r.column_name, r.recognizer, r.anonymization, r.domain_tweak) for r in rows], methods, recognizers)
