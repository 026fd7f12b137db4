"""Jobs that protect tables: policies, masks, ranges, redaction, EAV handling
and joins on tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.functions import checks
from velado.functions.text import canonical_text
from velado.functions.tokens import keyed_hash, shape_token
from velado.operators import detect as D
from velado.operators import eav
from velado.operators.joins import join_row_count, keyed_join
from velado.operators.protect import anonymize_dataset, apply_policy
from velado.operators.redact import apply_redaction, kept_spans, redact_columns
from velado.plans.common import DEMO_KEY, table
from velado.policy import Method, Policy, Recognizer, Rule
from velado.sources.files import parquet_sink
from velado.sources.scratch import scratch_dir

SALARY_BAND_WIDTH = 500_000

# The shipped EAV policy: a keyed hash for authors and a shape token for the
# parent key, with the catch-all user detector as its recognizer.
EAV_POLICY = Policy(
    methods=(Method("hash_sha256", "SHA-256"), Method("fpe_preservation", "FF1")),
    recognizers=(Recognizer("custom_user", "regex", ".*", 0.5),),
    rules=(
        Rule("user_id", "custom_user", "hash_sha256"),
        Rule("pk_parenttab", "custom_user", "fpe_preservation", "gorsdav_table_tweak"),
    ),
)

# The sample customer policy: a shape token for the national ID number in the
# survey domain, keyed hashes for e-mail and name.
HOLDER_POLICY = Policy(
    methods=(Method("rut_fpe", "FF1", "global_tweak"), Method("email_hash", "SHA-256")),
    recognizers=(Recognizer("chilean_rut", "regex", D.RUT_PATTERN, 0.8),),
    rules=(
        Rule("rut_cliente", "chilean_rut", "rut_fpe", "encuestas"),
        Rule("email", "email", "email_hash"),
        Rule("nombre", "email", "email_hash"),
    ),
)


def _redaction_detectors() -> list[D.Detector]:
    return [D.rut_free_text(), D.email(), D.phone(), D.credit_card()]


# ------------------------------------------------------------ policies


def apply_policy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The EAV policy plus two composed rules on the value column (a hash,
    then a shape token of that hash) applied in place to the change log."""
    policy = Policy(
        methods=EAV_POLICY.methods,
        recognizers=EAV_POLICY.recognizers,
        rules=EAV_POLICY.rules
        + (Rule("value", "custom_user", "hash_sha256"), Rule("value", "custom_user", "fpe_preservation", "t2")),
    )
    return apply_policy(table(spark, base_dir, "attr_values"), policy, DEMO_KEY)


def anonymize_parquet_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the holder table, protect it by the sample policy, write Parquet
    to a fresh folder of the checkpoint area, and read the result back."""
    out = scratch_dir(spark, "anonymize-parquet")
    anonymize_dataset(
        spark, HOLDER_POLICY, DEMO_KEY, f"{base_dir.rstrip('/')}/account_holders.parquet", "parquet", out
    )
    return spark.read.parquet(out)


def anonymize_declared_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """A policy applied by its declared algorithms: SHA-256 methods hash with the
    rule's tweak, else the method's default, else the default domain, as salt."""
    policy = Policy(
        methods=(Method("mask_a", "SHA-256", "global_tweak"), Method("email_hash", "SHA-256")),
        recognizers=(),
        rules=(
            Rule("rut_cliente", "chilean_rut", "mask_a", "encuestas"),
            Rule("email", "email", "mask_a"),
            Rule("telefono", "phone", "email_hash"),
        ),
    )
    return apply_policy(table(spark, base_dir, "account_holders"), policy, DEMO_KEY, mode="declared")


# ------------------------------------------------------------ masks and ranges


def mask_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marital status hidden behind a constant; all else unchanged."""
    h = table(spark, base_dir, "account_holders")
    return h.select(*[checks.mask_value(F.col(c)).alias(c) if c == "estado_civil" else F.col(c) for c in h.columns])


def salary_band(text_col: str) -> tuple:
    units = checks.parse_amount_units(F.col(text_col))
    bounds = checks.band_bounds(units, SALARY_BAND_WIDTH)
    return bounds["lo"], bounds["hi"], checks.band_label(bounds["lo"], bounds["hi"])


def bucketize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salaries replaced by their 500,000-wide range."""
    h = table(spark, base_dir, "account_holders")
    lo, hi, band = salary_band("sueldo")
    return h.select("holder_id", lo.alias("lo"), hi.alias("hi"), band.alias("band"))


def salary_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary values of the change log counted per salary band."""
    av = table(spark, base_dir, "attr_values")
    _, _, band = salary_band("value")
    rows = av.where(eav.normalized_attribute(F.col("attr_name")) == "SUELDO").select(band.alias("band"), "pk_parenttab")
    return rows.groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("pk_parenttab").alias("parents"))


# ------------------------------------------------------------ redaction


def redact_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers, e-mails, phones and cards removed from notes."""
    n = table(spark, base_dir, "case_notes").select("note_id", "body")
    return redact_columns(n, ["body"], _redaction_detectors())


def redact_whole_cell_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-log values replaced whole when they hold an identifier."""
    av = table(spark, base_dir, "attr_values")
    dets = [D.rut_free_text(), D.email(), D.vehicle_plate()]
    hit = F.coalesce(D.any_match(F.col("value"), dets), F.lit(False))
    cols = [F.when(hit, F.lit("<REDACTED>")).otherwise(F.col("value")).alias("value") if c == "value" else F.col(c) for c in av.columns]
    return av.select(*cols, hit.alias("redacted"))


def redaction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans removed per note language and entity; the redacted notes are
    written to a fresh folder of the checkpoint area.

    The detectors run once: one pass writes the redacted notes together with
    each note's per-entity span counts to a staging folder. The notes are then
    copied without that column to their own folder, and the audit aggregates
    the staged counts, so neither step scans the text again."""
    n = table(spark, base_dir, "case_notes")
    dets = [D.rut_free_text(), D.email(), D.phone()]
    spans = F.col("_spans")

    def of_entity(e):
        return F.filter(spans, lambda s: s["entity"] == e)

    per_entity = F.transform(
        F.array_distinct(F.transform(spans, lambda s: s["entity"])),
        lambda e: F.struct(
            e.alias("entity"),
            F.size(of_entity(e)).alias("spans"),
            F.aggregate(of_entity(e), F.lit(0).cast("long"), lambda acc, s: acc + (s["end"] - s["start"])).alias("chars"),
        ),
    )
    staged_dir = scratch_dir(spark, "redaction-staging")
    staged = n.select("*", kept_spans(F.col("body"), dets).alias("_spans")).select(
        *[apply_redaction(F.col("body"), spans).alias("body") if c == "body" else F.col(c) for c in n.columns],
        per_entity.alias("_audit"),
    )
    parquet_sink(staged, staged_dir)
    staged = spark.read.parquet(staged_dir)
    parquet_sink(staged.drop("_audit"), scratch_dir(spark, "redacted-notes"))
    lang = F.lower(F.trim(F.col("lang")))
    return (
        staged.select(lang.alias("lang"), F.inline("_audit"))
        .groupBy("lang", "entity")
        .agg(
            F.sum("spans").cast("long").alias("spans"),
            F.count(F.lit(1)).alias("notes"),
            F.sum("chars").cast("long").alias("chars"),
        )
    )


def protected_notes_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notes joined to their holders for analysts: the holder key tokenized,
    the holder's commune attached and identifiers redacted from the text."""
    notes = table(spark, base_dir, "case_notes")
    holders = table(spark, base_dir, "account_holders").select("holder_id", "comuna")
    def tok(df):
        return keyed_hash(canonical_text(df, "holder_id"), DEMO_KEY, "analitica")

    joined = keyed_join(
        notes.select("note_id", "holder_id", "created_at", "body"),
        holders,
        tok(notes),
        tok(holders),
        how="left",
        token_name="holder_token",
    )
    view = joined.select("note_id", "holder_token", "comuna", "created_at", "body")
    return redact_columns(view, ["body"], [D.rut_free_text(), D.email()])


# ------------------------------------------------------------ EAV


def eav_pivot_anonymize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per parent entity with its latest identity attributes, protected."""
    av = table(spark, base_dir, "attr_values")
    wide = eav.pivot_latest(
        av, "pk_parenttab", "attr_name", "value", ["RUT", "NOMBRE", "APELLIDO", "ESTADO_CIVIL"], ["activity_date", "surrogate_id"]
    )
    return wide.select(
        "pk_parenttab",
        shape_token(F.col("RUT"), DEMO_KEY, "encuestas").alias("rut"),
        keyed_hash(F.col("NOMBRE"), DEMO_KEY).alias("nombre"),
        keyed_hash(F.col("APELLIDO"), DEMO_KEY).alias("apellido"),
        checks.mask_value(F.col("ESTADO_CIVIL")).alias("estado_civil"),
    )


def eav_route_anonymize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change-log value protected by the method its attribute routes it to."""
    av = table(spark, base_dir, "attr_values")

    def shape(v):
        return shape_token(v, DEMO_KEY, "gorsdav_table_tweak")

    def band(v):
        bounds = checks.band_bounds(checks.parse_amount_units(v), SALARY_BAND_WIDTH)
        return checks.band_label(bounds["lo"], bounds["hi"])

    routes = {"RUT": shape, "CUENTA_RUT": shape, "ESTADO_CIVIL": checks.mask_value, "SUELDO": band}
    return eav.route_by_attribute(av, "attr_name", "value", routes, lambda v: keyed_hash(v, DEMO_KEY))


def content_route_anonymize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change-log value protected by what a detector finds in it."""
    av = table(spark, base_dir, "attr_values")
    dets = [
        D.rut_exact(),
        D.Detector("EMAIL_ADDRESS", "^" + D.EMAIL_PATTERN + "$", 1.0),
        D.vehicle_plate(),
    ]

    def shape(v):
        return shape_token(v, DEMO_KEY, "rut")

    routes = {"CHILEAN_RUT": shape, "CHILEAN_PLATE": shape, "EMAIL_ADDRESS": lambda v: keyed_hash(v, DEMO_KEY)}
    return eav.route_by_content(av, "value", dets, routes)


# ------------------------------------------------------------ joins on tokens


def token_join_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements joined to holders on holder keys tokenized in the bank's domain."""
    m = table(spark, base_dir, "account_movements").select("movement_id", "holder_id", "monto")
    h = table(spark, base_dir, "account_holders").select("holder_id", "comuna")

    def tok(df):
        return keyed_hash(canonical_text(df, "holder_id"), DEMO_KEY, "banco")

    joined = keyed_join(m.select("movement_id", "holder_id", "monto"), h, tok(m), tok(h), token_name="holder_token")
    return joined.select("movement_id", "holder_token", "monto", "comuna")


def token_join_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per holder token on both sides of the movement join, and which tokens are hot.

    A token is hot when it has more than five times the median rows of its side.
    Both sides are counted before they meet, so a hot key costs one row."""

    def counts(name: str, movement: int) -> DataFrame:
        df = table(spark, base_dir, name)
        token = keyed_hash(canonical_text(df, "holder_id"), DEMO_KEY, "banco").alias("holder_token")
        return df.select(token, F.lit(movement).alias("movement"), F.lit(1 - movement).alias("holder"))

    rows = (
        counts("account_movements", 1)
        .unionByName(counts("account_holders", 0))
        .groupBy("holder_token")
        .agg(F.sum("movement").alias("movement_rows"), F.sum("holder").alias("holder_rows"))
    )
    sides = ["movement_rows", "holder_rows"]
    present = [F.when(F.col(c) > 0, F.col(c)) for c in sides]
    medians = rows.where("holder_token is not null").agg(*[F.percentile(c, F.lit(0.5)) for c in present]).first()
    hot = F.greatest(*[F.coalesce(F.col(c) > 5 * F.lit(m).cast("double"), F.lit(False)) for c, m in zip(sides, medians)])
    joined = F.when(F.col("holder_token").isNotNull(), F.col("movement_rows") * F.col("holder_rows")).otherwise(F.lit(0))
    return rows.select("holder_token", *sides, joined.cast("bigint").alias("joined_rows"), hot.alias("hot"))


def rut_token(col):
    """Keyed hash, in the bank's domain, of a RUT's normal form without hyphen."""
    parts = checks.rut_normal_parts(col)
    return keyed_hash(F.concat(parts["number"], parts["digit"]), DEMO_KEY, "banco")


def rut_linked_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements linked to holders through tokens of the normalized RUT, so that
    differently typed RUTs of one person link within the bank's domain."""
    m = table(spark, base_dir, "account_movements").select("movement_id", "rut_ordenante")
    h = table(spark, base_dir, "account_holders").select("holder_id", "rut_cliente")
    joined = keyed_join(m, h, rut_token(m["rut_ordenante"]), rut_token(h["rut_cliente"]), token_name="rut_token")
    return joined.select("movement_id", "holder_id", "rut_token")


def token_join_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined row counts of movements and holders on the plain holder key, on its
    keyed hash and on its shape token. Counts come from per-key counts of each
    side, so the join itself is never materialized."""
    m = table(spark, base_dir, "account_movements").select("holder_id")
    h = table(spark, base_dir, "account_holders").select("holder_id")

    def keys(df, kind):
        text = canonical_text(df, "holder_id")
        k = {"plain": F.col("holder_id"), "hash": keyed_hash(text, DEMO_KEY), "shape": shape_token(text, DEMO_KEY, "encuestas")}[kind]
        return df.select(k.alias("k"))

    kinds = ("plain", "hash", "shape")
    counts = None
    for kind in kinds:
        c = join_row_count(keys(m, kind), keys(h, kind), "k").select(F.lit(kind).alias("kind"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rows"))), F.lit(0)).cast("long").alias(f"{kind}_rows") for kind in kinds]
    )


# Domain separation stated in SQL over the same distinct RUT texts.
DOMAIN_SEPARATION_SQL = """
WITH v AS (
    SELECT DISTINCT rut_cliente AS v FROM account_holders WHERE rut_cliente IS NOT NULL AND rut_cliente <> ''
), t AS (
    SELECT sha256(v || 'fixture-key' || 'encuestas') AS a, sha256(v || 'fixture-key' || 'cobranza') AS b FROM v
)
SELECT (SELECT count(*) FROM t) AS n_values,
       (SELECT count(*) FROM (SELECT a FROM t INTERSECT SELECT b FROM t)) AS shared,
       (SELECT count(*) FROM t WHERE a = b) AS linked
"""


def domain_separation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether tokens of two domains ever link: counts of distinct values,
    tokens found in both domains, and values whose two tokens agree."""
    h = table(spark, base_dir, "account_holders")
    v = h.where(F.col("rut_cliente").isNotNull() & (F.col("rut_cliente") != "")).select("rut_cliente").distinct()
    toks = v.select(keyed_hash(F.col("rut_cliente"), DEMO_KEY, "encuestas").alias("a"), keyed_hash(F.col("rut_cliente"), DEMO_KEY, "cobranza").alias("b"))
    per_token = (
        toks.select(F.inline(F.array(F.struct(F.col("a").alias("t"), F.lit(1).alias("side")), F.struct(F.col("b").alias("t"), F.lit(2).alias("side")))))
        .groupBy("t")
        .agg(F.bit_or("side").alias("sides"))
    )
    parts = toks.select(
        F.lit(1).cast("long").alias("n_values"), F.lit(0).cast("long").alias("shared"), (F.col("a") == F.col("b")).cast("long").alias("linked")
    ).unionByName(
        per_token.select(
            F.lit(0).cast("long").alias("n_values"), (F.col("sides") == 3).cast("long").alias("shared"), F.lit(0).cast("long").alias("linked")
        )
    )
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_values", "shared", "linked")])


def shape_token_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape tokens shared by two or more distinct national ID texts."""
    h = table(spark, base_dir, "account_holders")
    per_value = (
        h.where(F.col("rut_cliente").isNotNull() & (F.col("rut_cliente") != ""))
        .groupBy("rut_cliente")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    toks = per_value.select(shape_token(F.col("rut_cliente"), DEMO_KEY, "encuestas").alias("token"), "rows")
    return (
        toks.groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_values"), F.sum("rows").cast("long").alias("n_rows"))
        .where(F.col("n_values") >= 2)
    )


def policy_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule column: rows, values a policy tokenized, and values it passed
    through as NULL or empty."""
    h = table(spark, base_dir, "account_holders")
    cols = ["rut_cliente", "email", "nombre", "telefono", "cuenta"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        v = F.col(c)
        aggs += [
            F.sum((v.isNotNull() & (v != "")).cast("long")).alias(f"t_{c}"),
            F.sum(v.isNull().cast("long")).alias(f"n_{c}"),
            F.sum((v == "").cast("long")).alias(f"e_{c}"),
        ]
    totals = h.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(f"t_{c}"), F.lit(0)).alias("tokenized"),
                F.coalesce(F.col(f"n_{c}"), F.lit(0)).alias("nulls"),
                F.coalesce(F.col(f"e_{c}"), F.lit(0)).alias("empties"),
            )
            for c in cols
        ]
    )
    return totals.select("rows", F.inline(stacked)).select("column_name", "rows", "tokenized", "nulls", "empties")


def rut_normalize_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """National ID numbers in one normal form with their verification digit
    checked; rows that are not valid are written to a quarantine folder."""
    h = table(spark, base_dir, "account_holders")
    out = h.select("holder_id", "rut_cliente", checks.rut_normalize(F.col("rut_cliente")).alias("rut_norm"), checks.rut_valid(F.col("rut_cliente")).alias("valid"))
    parquet_sink(out.where(~F.coalesce(F.col("valid"), F.lit(False))), scratch_dir(spark, "rut-quarantine"))
    return out
