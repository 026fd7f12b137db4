"""Apply a protection policy to a table, and the read-protect-write job.

Rules are applied in list order and in place: each rule's column is replaced by
its token, rows, column order and all other columns are kept, and two rules on
one column compose (the second protects the first one's output). All rules
fold into one projection, so protecting a table is a map-only job with no
shuffle and no Python.

Two modes choose the token of a rule:

* ``"compat"`` (default) chooses by the method's lower-cased *name*: one
  containing ``fpe`` gives the shape token ``S(v, tweak)`` (the rule's tweak,
  or ``global_default`` when it is missing or empty), else one containing
  ``hash`` gives ``H(v, '')``, ignoring any tweak. A method with neither word
  is an error rather than leaving the column in clear.
* ``"declared"`` follows the method's declared *algorithm*: ``SHA-256`` hashes
  with the tweak as salt (the rule's, else the method's default, else
  ``global_default``), so domains do not link; ``FF1`` and ``FF3`` encrypt
  with real format-preserving encryption and need an AES key. They never fall
  back to the shape token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velado.functions.text import canonical_text
from velado.functions.tokens import DEFAULT_DOMAIN, keyed_hash, key_bytes, shape_token
from velado.policy import Method, Policy, PolicyError, Rule
from velado.sources.files import check_format, read_table, write_table

MODES = ("compat", "declared")


def _compat_token(v: Column, rule: Rule, method: Method, key: bytes) -> Column:
    name = method.name.lower()
    if "fpe" in name:
        return shape_token(v, key, rule.domain_tweak or DEFAULT_DOMAIN)
    if "hash" in name:
        return keyed_hash(v, key)
    raise PolicyError(
        f"method {method.name!r} on column {rule.column!r} names neither 'fpe' nor 'hash'; "
        "refusing to leave the column in clear"
    )


def _declared_token(v: Column, rule: Rule, method: Method, key: bytes, fpe_key: bytes | None) -> Column:
    tweak = rule.domain_tweak or method.default_tweak or DEFAULT_DOMAIN
    if method.algorithm == "SHA-256":
        return keyed_hash(v, key, tweak)
    if fpe_key is None:
        raise PolicyError(
            f"method {method.name!r} declares {method.algorithm}; format-preserving encryption needs an AES key "
            "(fpe_key) and never falls back to a shape token"
        )
    from velado.functions import fpe

    if method.algorithm == "FF1":
        encrypted = fpe.ff1_encrypt(v, fpe_key, tweak.encode("utf-8"))
    else:
        encrypted = fpe.ff3_encrypt(v, fpe_key, fpe.ff3_tweak(tweak))
    refused = F.raise_error(F.lit(f"column {rule.column!r} holds a value that {method.algorithm} cannot encrypt: not only digits, or too few or many"))
    return F.when(v.isNull() | (v == F.lit("")), v).otherwise(F.coalesce(encrypted, refused.cast("string")))


def check_rule_columns(df: DataFrame, policy: Policy) -> None:
    """A rule on a column the table lacks is an error."""
    missing = [r.column for r in policy.rules if r.column not in df.columns]
    if missing:
        raise PolicyError(f"rules name columns missing from the table: {missing}")


def protected_columns(
    df: DataFrame,
    policy: Policy,
    key: bytes | str,
    mode: str = "compat",
    fpe_key: bytes | None = None,
) -> list[Column]:
    """The projection that applies ``policy`` to ``df``, one column per input column."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    policy.validate()
    check_rule_columns(df, policy)
    k = key_bytes(key)
    by_column: dict[str, list[Rule]] = {}
    for rule in policy.rules:
        by_column.setdefault(rule.column, []).append(rule)
    out = []
    for name in df.columns:
        rules = by_column.get(name)
        if not rules:
            out.append(df[f"`{name}`"])
            continue
        expr = canonical_text(df, name)
        for rule in rules:
            method = policy.method(rule.anonymization)
            if mode == "compat":
                expr = _compat_token(expr, rule, method, k)
            else:
                expr = _declared_token(expr, rule, method, k, fpe_key)
        out.append(expr.alias(name))
    return out


def apply_policy(
    df: DataFrame,
    policy: Policy,
    key: bytes | str,
    mode: str = "compat",
    fpe_key: bytes | None = None,
) -> DataFrame:
    """``df`` with every rule applied in place; see the module notes."""
    return df.select(*protected_columns(df, policy, key, mode, fpe_key))


def anonymize_dataset(
    spark: SparkSession,
    policy: Policy,
    key: bytes | str,
    input_path: str,
    input_format: str = "csv",
    output_path: str | None = None,
    delimiter: str = ",",
    quote: str = '"',
    escape: str | None = "\\",
    mode: str = "compat",
    infer: str | None = None,
    fpe_key: bytes | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a table, protect it and, when ``output_path`` is given, overwrite
    that folder in the input's format (CSV keeps delimiter and quote).

    The policy and the format are checked before any data is read. CSV is read
    with type inference: ``infer`` defaults to ``"compat"`` in compat mode, as
    the tool always has, and to no inference (text kept exactly) in declared
    mode. ``multiline`` is for CSV with line breaks inside quotes. Returns the
    protected table."""
    policy.validate()
    key_bytes(key)
    fmt = check_format(input_format)
    if infer is None and mode == "compat":
        infer = "compat"
    df = read_table(spark, input_path, fmt, delimiter=delimiter, quote=quote, escape=escape, infer=infer, multiline=multiline)
    protected = apply_policy(df, policy, key, mode, fpe_key)
    if output_path is not None:
        write_table(protected, output_path, fmt, delimiter=delimiter, quote=quote, escape=escape)
    return protected
