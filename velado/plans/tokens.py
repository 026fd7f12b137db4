"""Jobs that issue tokens: canonical text, hashes, shape tokens, domains, and
revenue computed on pseudonymized keys only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.functions.text import canonical_text
from velado.functions.tokens import DEFAULT_DOMAIN, keyed_hash, salted_hash, shape_token
from velado.operators.release import report_counts
from velado.operators.standins import replace_terms, restore_terms, stand_ins
from velado.plans.common import DEMO_KEY, table

# The same answer computed on the plain keys: pseudonymizing both keys under one
# key must not change which orders join which customers.
SEGMENT_REVENUE_SQL = """
SELECT c.c_mktsegment,
       CAST(SUM(CAST(o.o_totalprice AS DECIMAL(38, 6))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT c.c_custkey) AS buyers
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment
"""


# The keyed hash of each holder's e-mail, stated in SQL for comparison.
KEYED_HASH_SQL = """
SELECT holder_id,
       CASE WHEN email = '' THEN '' ELSE sha256(email || 'fixture-key') END AS email_token
FROM account_holders
"""

# The keyed hash of each holder's RUT salted with the 'crm' domain, stated in SQL.
SALTED_HASH_SQL = """
SELECT holder_id,
       CASE WHEN rut_cliente = '' THEN '' ELSE sha256(rut_cliente || 'fixture-key' || 'crm') END AS rut_token
FROM account_holders
"""


def canonical_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact text that tokens of each movement column are computed from."""
    m = table(spark, base_dir, "account_movements")
    return m.select(
        "movement_id",
        canonical_text(m, "holder_id").alias("holder_id_text"),
        canonical_text(m, "monto").alias("monto_text"),
        canonical_text(m, "booked_at").alias("booked_at_text"),
        canonical_text(m, "glosa").alias("glosa_text"),
    )


def keyed_hash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses replaced by keyed hash tokens, exactly as stored."""
    h = table(spark, base_dir, "account_holders")
    return h.select("holder_id", keyed_hash(F.col("email"), DEMO_KEY).alias("email_token"))


def salted_hash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """National ID numbers hashed with the salt of the CRM domain."""
    h = table(spark, base_dir, "account_holders")
    return h.select("holder_id", salted_hash(F.col("rut_cliente"), DEMO_KEY, "crm").alias("rut_token"))


def shape_token_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """National ID numbers replaced by shape-keeping tokens of the survey domain."""
    h = table(spark, base_dir, "account_holders")
    return h.select("holder_id", "rut_cliente", shape_token(F.col("rut_cliente"), DEMO_KEY, "encuestas").alias("rut_token"))


def domain_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scan issuing each national ID number's token in three domains; the
    empty domain name stands for the default domain."""
    h = table(spark, base_dir, "account_holders")
    domains = ["encuestas", "cobranza", ""]
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("domain"), keyed_hash(F.col("rut_cliente"), DEMO_KEY, d or DEFAULT_DOMAIN).alias("token"))
            for d in domains
        ]
    )
    return h.select("holder_id", F.inline(pairs))


def segment_revenue(orders: DataFrame, customers: DataFrame, key: bytes | str) -> DataFrame:
    """Revenue and distinct buyers per market segment, joining orders to
    customers only through keyed tokens of the customer key.

    Orders are first summed per buyer token (partial aggregation before the
    shuffle), so the join moves at most one row per buyer; the aggregate's
    hash partitioning on the token is reused by the join."""
    o = orders.where(F.col("o_custkey").isNotNull()).select(
        keyed_hash(canonical_text(orders, "o_custkey"), key).alias("buyer"),
        F.col("o_totalprice").cast("decimal(38,6)").alias("price"),
    )
    per_buyer = o.groupBy("buyer").agg(F.sum("price").alias("spent"))
    c = customers.where(F.col("c_custkey").isNotNull()).select(
        keyed_hash(canonical_text(customers, "c_custkey"), key).alias("buyer"), "c_mktsegment"
    )
    joined = per_buyer.join(c, "buyer")
    return joined.groupBy("c_mktsegment").agg(
        F.sum("spent").cast("double").alias("revenue"),
        F.countDistinct("buyer").alias("buyers"),
    )


def pseudonymized_segment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and buyers per market segment from pseudonymized keys only."""
    return segment_revenue(table(spark, base_dir, "orders"), table(spark, base_dir, "customer"), DEMO_KEY)


def dictionary_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communes of customers replaced by other real places, and found again from these.

    Writes a report of how many values the dictionary of places does not hold."""
    places = table(spark, base_dir, "place_lexicon").where("entity = 'LOCATION'")
    holders = table(spark, base_dir, "account_holders").select("holder_id", "comuna")
    pairs = stand_ins(places, "term", DEMO_KEY, "Capa_Gold")
    hidden = replace_terms(holders, "comuna", pairs, "comuna_token")
    missing = F.col("comuna_token").isNull()
    counts = hidden.agg(F.count_if(missing & (F.col("comuna") != "")), F.count_if(~missing)).first()
    report_counts(spark, "dictionary-tokens", {"outside_dictionary": counts[0], "replaced": counts[1]})
    return restore_terms(hidden.drop("comuna"), "comuna_token", pairs, "comuna_restored")
