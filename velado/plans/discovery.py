"""Jobs that discover personal data and propose protection rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.functions.tokens import keyed_hash, shape_token
from velado.operators import detect as D
from velado.operators import discover as X
from velado.operators.nested import nested_cells
from velado.operators.protect import apply_policy
from velado.operators.samples import cells_below, cells_per_column, sample_columns
from velado.plans.common import DEMO_KEY, table
from velado.policy import Policy, Recognizer
from velado.sources.files import csv_sink, parquet_sink
from velado.sources.scratch import scratch_dir, written

SAMPLE_SIZE = 1000
#: Tables searched together.
CATALOG = ("account_holders", "account_movements", "attr_values", "case_notes")
# The catch-all user detector of the shipped EAV base policy, and a weak one
# that the score threshold must drop.
CUSTOM_USER = D.regex_detector("custom_user", ".*", 0.5)
WEAK_DIGITS = D.regex_detector("weak_digits", r"\d{4}", 0.3)


# The recognizers that the base policy for account movements declares.
MOVEMENT_POLICY = Policy(
    recognizers=(
        Recognizer("chilean_rut", pattern=D.RUT_PATTERN),
        Recognizer("cl_cuenta_rut", pattern=D.BANK_ACCOUNT_PATTERN),
    )
)


def _holder_detectors() -> list[D.Detector]:
    return [D.rut(), D.email(), D.vehicle_plate(), D.bank_account()]


def _holder_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = X.candidate_cells(table(spark, base_dir, "account_holders"))
    return X.entity_counts(cells, _holder_detectors())


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discovery's sample: the 1,000 holder rows with the smallest keys."""
    return X.sample_rows(table(spark, base_dir, "account_holders"), SAMPLE_SIZE, ["holder_id"])


def sample_rows_hashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable pseudo-random sample of 1,000 holder rows by keyed hash."""
    return X.hashed_order_sample(table(spark, base_dir, "account_holders"), SAMPLE_SIZE, "holder_id", DEMO_KEY)


def candidate_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every holder cell worth scanning, as (holder, column, text)."""
    cells = X.candidate_cells(table(spark, base_dir, "account_holders"), keep=["holder_id"])
    return cells.select("holder_id", "column_name", "cell")


def confident_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings in change-log authors and values that reach score 0.5."""
    av = table(spark, base_dir, "attr_values")
    cells = X.candidate_cells(av, ["user_id", "value"], keep=["surrogate_id"])
    return X.confident_findings(cells, [CUSTOM_USER, D.rut(), WEAK_DIGITS], 0.5, keep=["surrogate_id"])


def entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings per holder column and entity over the whole table."""
    return _holder_counts(spark, base_dir).select("column_name", "entity", "hits")


def dominant_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holder column's most frequent entity."""
    return X.dominant_entity(_holder_counts(spark, base_dir)).select("column_name", "entity", "hits")


def recommend_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """A proposed protection rule per holder column with findings."""
    rules = X.recommend_rules(X.dominant_entity(_holder_counts(spark, base_dir)))
    return rules.orderBy("column_pos").select("column_name", "recognizer", "anonymization", "domain_tweak")


def discover_policy_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules proposed from the first 1,000 holder rows."""
    sample = X.sample_rows(table(spark, base_dir, "account_holders"), SAMPLE_SIZE, ["holder_id"])
    return X.discover_policy(sample, [D.rut(), D.email()])


def discover_policy_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules proposed from every movement row."""
    return X.discover_policy(table(spark, base_dir, "account_movements"), [D.rut(), D.email()])


def discover_policy_recognizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules proposed from every movement row by the recognizers of a base policy
    and the general detectors of e-mail addresses, payment cards and IP addresses.

    Entities in less than a tenth of a column's cells are ignored, and payment
    cards keep their shape. The anonymize job must accept the rules as they are."""
    movements = table(spark, base_dir, "account_movements")
    detectors = X.policy_detectors(MOVEMENT_POLICY, [D.email(), D.credit_card(), D.ip_address()])
    rules = written(X.propose_rules(movements, detectors, min_ratio=0.1, shape_entities=["CREDIT_CARD"]), "rules")
    apply_policy(movements, X.rules_policy(rules, detectors), DEMO_KEY)
    return rules


def discover_policy_eav(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules proposed for the change log's columns from its first 1,000 changes,
    with the catch-all user detector of the shipped base policy."""
    sample = X.sample_rows(table(spark, base_dir, "attr_values"), SAMPLE_SIZE, ["surrogate_id"])
    rules = X.discover_policy(sample, [CUSTOM_USER, D.rut()])
    return rules.select("column_name", "entity", "hits", "anonymization", "domain_tweak")


def eav_discover_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data profiled per attribute of the change log, with a proposed route."""
    av = table(spark, base_dir, "attr_values")
    attr = F.trim(F.upper("attr_name"))
    cells = av.select(attr.alias("attribute"), F.col("value").alias("cell")).where(F.col("cell").isNotNull())
    stats = X.column_entity_stats(cells, [D.rut(), D.email(), D.vehicle_plate()], None, group=["attribute"])
    best = F.min_by(F.struct("cells", "entity", "hits"), F.struct(-F.col("hits"), "entity")).alias("best")
    return stats.groupBy("attribute").agg(best).select(
        "attribute",
        F.col("best.cells").cast("long").alias("cells"),
        "best.entity",
        F.col("best.hits").cast("long").alias("hits"),
        X.proposed_method(F.col("best.entity")).alias("anonymization"),
    )


def catalog_pii_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells holding personal data per table, column and entity, in one job."""
    dets = [D.rut(), D.email(), D.vehicle_plate()]
    parts = []
    for name in CATALOG:
        stats = X.column_entity_stats(X.candidate_cells(table(spark, base_dir, name)), dets, None)
        parts.append(stats.select(F.lit(name).alias("table_name"), "column_name", "entity", "cells_with", "hits", "cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "entity",
        F.col("cells_with").cast("long").alias("cells_with"),
        F.col("hits").cast("long").alias("hits"),
        F.col("cells").cast("long").alias("cells"),
        (F.col("cells_with") / F.col("cells")).alias("ratio"),
    )


def nested_pii_inventory(records: DataFrame) -> DataFrame:
    """Cells holding personal data per path of nested payment records; ``detalle`` holds JSON text."""
    cells = nested_cells(records, json_columns=["detalle"])
    stats = X.column_entity_stats(cells, [D.rut(), D.email(), D.credit_card()], None, group=["path"])
    return stats.select("path", "entity", *(F.col(c).cast("bigint").alias(c) for c in ("cells", "cells_with", "hits")))


def residual_findings(df: DataFrame, detectors: list[D.Detector]) -> DataFrame:
    """``(column_name, entity, hits)`` still found in a (protected) table."""
    return X.entity_counts(X.candidate_cells(df), detectors, None).select("column_name", "entity", "hits")


def residual_pii_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data left in, or resembled by, a protected holder table.

    Fails when a protected column still holds e-mail findings."""
    h = table(spark, base_dir, "account_holders")
    protected = h.select(
        *[
            shape_token(F.col(c), DEMO_KEY, "encuestas").alias(c) if c == "rut_cliente"
            else keyed_hash(F.col(c), DEMO_KEY).alias(c) if c in ("email", "nombre")
            else F.col(c)
            for c in h.columns
        ]
    )
    found = written(residual_findings(protected, [D.rut(), D.email(), D.bank_account()]), "residual-findings")
    leaks = found.where(F.col("column_name").isin("rut_cliente", "email", "nombre") & (F.col("entity") == "EMAIL_ADDRESS"))
    if leaks.limit(1).count() > 0:
        raise RuntimeError("a protected column still holds e-mail addresses")
    return found


#: Standard deviations that the allowed error of a sampled ratio spans.
SAMPLE_DEVIATIONS = 6


def sampled_pii_ratio_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of holder cells per column that hold a national ID number or an
    e-mail address, estimated from a sample of each column's filled cells.

    A ratio may be off by 5 % of itself or by 0.005, whichever is more. That is
    hardest to meet at a ratio of 0.1, which fixes the cells needed from an
    endless column; a finite one needs fewer, and always less than all."""
    h = table(spark, base_dir, "account_holders")
    needed = SAMPLE_DEVIATIONS**2 * 0.1 * 0.9 / 0.005**2
    shares = {column: needed / (needed + n) for column, n in cells_per_column(h).items() if n}
    if not shares:
        return spark.createDataFrame([], "column_name string, ratio double")
    cells = cells_below(h, "holder_id", DEMO_KEY, "ratio", shares)
    flagged = D.any_match(F.col("cell"), [D.rut(), D.email()])
    return cells.groupBy("column_name").agg(F.avg(flagged.cast("double")).alias("ratio"))


def sample_catalog_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same number of filled cells from every column of four tables; rows are known by their first column."""
    samples = []
    for name in CATALOG:
        df = table(spark, base_dir, name)
        cells = sample_columns(df, df.columns[0], SAMPLE_SIZE, DEMO_KEY, name)
        samples.append(cells.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, samples)


def discover_and_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discover rules over all holder rows, then apply them.

    Side outputs in the session's checkpoint folder: the proposed rules (CSV)
    and a residual report of columns that still hold findings after protection
    (Parquet). Returns the protected table, read back from where it was written."""
    h = table(spark, base_dir, "account_holders")
    dets = [D.rut(), D.email()]
    rules = X.discover_policy(h, dets)
    out = scratch_dir(spark, "discover-and-apply")
    csv_sink(rules, f"{out}/rules")
    policy = X.rules_policy(spark.read.option("header", True).csv(f"{out}/rules"), dets)
    protected = apply_policy(h, policy, DEMO_KEY)
    parquet_sink(protected, f"{out}/protected")
    result = spark.read.parquet(f"{out}/protected")
    parquet_sink(residual_findings(result, dets), f"{out}/residual")
    return result
