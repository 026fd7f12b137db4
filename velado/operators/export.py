"""Exports of protected tables for consumers outside the protection domain.

* :func:`detokenize_export` decrypts the format-preserving-encrypted columns of
  a protected table on the cluster and writes plain CSV for an authorized
  consumer. It refuses a policy holding any one-way rule (a hash or a shape
  token), since such a column cannot be brought back and would otherwise be
  exported as if it were plain.
* :func:`protected_export` re-issues the encrypted columns in a recipient's
  domain (decrypt under the owner's tweak and encrypt under the recipient's
  in one expression), so the plain value never leaves the executor's memory
  and the recipient's tokens do not link to the owner's.

Both are map-only jobs that overwrite the output folder; nothing is printed
or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velado.functions import fpe
from velado.policy import Method, Policy, PolicyError, Rule
from velado.sources.files import csv_sink
from velado.functions.tokens import DEFAULT_DOMAIN

REVERSIBLE = ("FF1", "FF3")


def _tweak(rule: Rule, method: Method) -> str:
    return rule.domain_tweak or method.default_tweak or DEFAULT_DOMAIN


def _cipher(method: Method, decrypt: bool):
    if method.algorithm == "FF1":
        f = fpe.ff1_decrypt if decrypt else fpe.ff1_encrypt
        return lambda c, k, t: f(c, k, t.encode("utf-8"))
    f = fpe.ff3_decrypt if decrypt else fpe.ff3_encrypt
    return lambda c, k, t: f(c, k, fpe.ff3_tweak(t))


def reversible_rules(policy: Policy) -> list[tuple[Rule, Method]]:
    """The policy's rules with their methods; an error if any is one-way."""
    policy.validate()
    out = []
    for rule in policy.rules:
        method = policy.method(rule.anonymization)
        if method.algorithm not in REVERSIBLE:
            raise PolicyError(
                f"rule on {rule.column!r} uses one-way method {method.name!r} ({method.algorithm}); "
                "it cannot be decrypted for export"
            )
        out.append((rule, method))
    columns = [r.column for r, _ in out]
    if len(set(columns)) != len(columns):
        raise PolicyError("an export policy holds one rule per column")
    return out


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    missing = [c for c in exprs if c not in df.columns]
    if missing:
        raise PolicyError(f"rules name columns missing from the table: {missing}")
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns])


def decrypted(df: DataFrame, policy: Policy, fpe_key: bytes) -> DataFrame:
    """``df`` with every rule's column decrypted in place."""
    exprs = {}
    for rule, method in reversible_rules(policy):
        exprs[rule.column] = _cipher(method, True)(F.col(f"`{rule.column}`").cast("string"), fpe_key, _tweak(rule, method))
    return _replace(df, exprs)


def reissued(df: DataFrame, policy: Policy, fpe_key: bytes, recipient_tweak: str) -> DataFrame:
    """``df`` with every rule's column re-encrypted under ``recipient_tweak``.

    Decryption and encryption are two projections, so each value is decrypted
    once; the plain value exists only inside the task, between the two."""
    rules = reversible_rules(policy)
    plain_cols = {rule.column: f"__plain_{i}" for i, (rule, _) in enumerate(rules)}
    staged = df.select(
        "*",
        *[
            _cipher(method, True)(F.col(f"`{rule.column}`").cast("string"), fpe_key, _tweak(rule, method)).alias(
                plain_cols[rule.column]
            )
            for rule, method in rules
        ],
    )
    exprs = {
        rule.column: _cipher(method, False)(F.col(plain_cols[rule.column]), fpe_key, recipient_tweak)
        for rule, method in rules
    }
    return _replace(staged, exprs).select(*[F.col(f"`{c}`") for c in df.columns])


def detokenize_export(
    df: DataFrame, policy: Policy, fpe_key: bytes, path: str, delimiter: str = ",", quote: str = '"'
) -> None:
    """Decrypt the policy's columns and overwrite ``path`` with plain CSV."""
    out = decrypted(df, policy, fpe_key)
    csv_sink(out, path, delimiter=delimiter, quote=quote)


def protected_export(
    df: DataFrame,
    policy: Policy,
    fpe_key: bytes,
    path: str,
    recipient_tweak: str | None = None,
    delimiter: str = ",",
    quote: str = '"',
) -> None:
    """Overwrite ``path`` with the protected table as CSV: tokens as they are,
    or re-issued in the recipient's domain when ``recipient_tweak`` is given."""
    out = df if recipient_tweak is None else reissued(df, policy, fpe_key, recipient_tweak)
    csv_sink(out, path, delimiter=delimiter, quote=quote)
