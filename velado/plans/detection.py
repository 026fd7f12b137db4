"""Jobs that find personal data in text and identifier columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.functions import checks
from velado.operators import detect as D
from velado.operators.lexicon import find_terms
from velado.operators.names import find_names, train_names
from velado.plans.common import table

# Support-ticket references: a user-defined detector as a policy would declare it.
TICKET_REF_PATTERN = r"\bRef \d{8}-\d\b"


def _findings(df: DataFrame, key: str, text: str, detectors: list[D.Detector]) -> DataFrame:
    return D.find_all(df, text, detectors, keep=[key])


def detect_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket references in contact notes, by one user-defined pattern."""
    det = D.regex_detector("ticket_ref", TICKET_REF_PATTERN, 0.6)
    return _findings(table(spark, base_dir, "case_notes"), "note_id", "body", [det])


def analyze_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custom and built-in detectors together over contact notes."""
    dets = [D.rut(), D.email(), D.vehicle_plate(), D.ip_address()]
    return _findings(table(spark, base_dir, "case_notes"), "note_id", "body", dets)


def detect_rut(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hyphenated national ID numbers anywhere in contact notes."""
    return _findings(table(spark, base_dir, "case_notes"), "note_id", "body", [D.rut()])


def detect_rut_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored ID value is exactly one hyphenated national ID number."""
    h = table(spark, base_dir, "account_holders")
    return h.select("holder_id", "rut_cliente", D.matches_whole(F.col("rut_cliente"), D.rut_exact()).alias("is_rut"))


def detect_rut_free_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """National ID numbers with optional dots and hyphen in contact notes."""
    return _findings(table(spark, base_dir, "case_notes"), "note_id", "body", [D.rut_free_text()])


def detect_vehicle_plate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle plates in the values of the change log."""
    return _findings(table(spark, base_dir, "attr_values"), "surrogate_id", "value", [D.vehicle_plate()])


def detect_bank_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account numbers built from a national ID number without its hyphen."""
    return _findings(table(spark, base_dir, "account_holders"), "holder_id", "cuenta", [D.bank_account()])


def detect_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses in movement descriptions."""
    return _findings(table(spark, base_dir, "account_movements"), "movement_id", "glosa", [D.email()])


def detect_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone numbers (8 to 12 digits) in contact notes."""
    return _findings(table(spark, base_dir, "case_notes"), "note_id", "body", [D.phone()])


def detect_credit_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stored card number passes the Luhn check."""
    m = table(spark, base_dir, "account_movements")
    return m.select("movement_id", "tarjeta", checks.card_number_valid(F.col("tarjeta")).alias("is_card"))


def detect_crypto_wallet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base58Check wallet addresses in contact notes."""
    return _findings(table(spark, base_dir, "case_notes"), "note_id", "body", [D.crypto_wallet()])


def detect_ip_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """IP version of each stored source address."""
    m = table(spark, base_dir, "account_movements")
    return m.select("movement_id", "ip_origen", checks.ip_version(F.col("ip_origen")).alias("ip_version"))


def detect_date_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birth dates in common numeric forms, as calendar dates."""
    h = table(spark, base_dir, "account_holders")
    d = checks.parse_numeric_date(F.col("fecha_nacimiento"))
    return h.select("holder_id", "fecha_nacimiento", d.alias("birth_date"), d.isNotNull().alias("is_date_time"))


def detect_named_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places, organizations and person names in notes, by the bundled lexicon."""
    notes = table(spark, base_dir, "case_notes")
    lexicon = table(spark, base_dir, "place_lexicon")
    return find_terms(notes, "body", lexicon, keep=["note_id"])


def detect_named_entities_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of persons, places and organizations in notes, by a model trained on marked notes."""
    model = train_names(table(spark, base_dir, "note_annotations"), "text_id", "body", "spans")
    return find_names(table(spark, base_dir, "case_notes"), "body", model, keep=["note_id"])
