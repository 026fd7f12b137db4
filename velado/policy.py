"""Protection policies: which columns to protect, and how.

A policy declares methods (a name, an algorithm and an optional default tweak),
detectors ("recognizers") and rules (a column, a recognizer, a method and an
optional domain tweak). It is validated before any data is read:

* a regex recognizer needs a non-empty pattern, and a score lies in [0, 1];
* a rule names a declared method;
* a rule names a declared recognizer or a built-in one (``email``, ``phone``
  and the lower-cased built-in entity names);
* a rule holds no keys other than its four fields.

The ``engine`` and ``crypto.kms`` blocks of a policy document are accepted and
ignored: the data key is an argument of the job, never part of the policy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

ALGORITHMS = ("SHA-256", "FF1", "FF3")
RECOGNIZER_TYPES = ("regex", "presidio_built_in")

# Recognizer names accepted without a declaration: the two short aliases and the
# lower-cased entity names of the built-in and Chilean detectors.
BUILT_IN_RECOGNIZERS = frozenset(
    {
        "email",
        "phone",
        "email_address",
        "phone_number",
        "credit_card",
        "crypto",
        "ip_address",
        "date_time",
        "location",
        "organization",
        "person",
        "chilean_rut",
        "chilean_plate",
        "chilean_bank_account",
    }
)

# The two methods that discovery proposes, declared with its proposals.
HASH_METHOD = "hash_sha256"
SHAPE_METHOD = "fpe_preservation"


class PolicyError(ValueError):
    """A policy that fails validation."""


@dataclass(frozen=True)
class Method:
    name: str
    algorithm: str = "SHA-256"
    default_tweak: str | None = None


@dataclass(frozen=True)
class Recognizer:
    name: str
    type: str = "regex"
    pattern: str | None = None
    score: float = 0.8


@dataclass(frozen=True)
class Rule:
    column: str
    recognizer: str
    anonymization: str
    domain_tweak: str | None = None


@dataclass(frozen=True)
class Policy:
    methods: tuple[Method, ...] = ()
    recognizers: tuple[Recognizer, ...] = ()
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def method(self, name: str) -> Method:
        for m in self.methods:
            if m.name == name:
                return m
        raise PolicyError(f"rule names undeclared method {name!r}")

    def validate(self) -> "Policy":
        for r in self.recognizers:
            if r.type not in RECOGNIZER_TYPES:
                raise PolicyError(f"recognizer {r.name!r}: unknown type {r.type!r}")
            if r.type == "regex" and not r.pattern:
                raise PolicyError(f"recognizer {r.name!r}: a regex recognizer needs a non-empty pattern")
            if not 0.0 <= float(r.score) <= 1.0:
                raise PolicyError(f"recognizer {r.name!r}: score {r.score} is outside [0, 1]")
        for m in self.methods:
            if m.algorithm not in ALGORITHMS:
                raise PolicyError(f"method {m.name!r}: unknown algorithm {m.algorithm!r}")
        declared = {m.name for m in self.methods}
        known = {r.name for r in self.recognizers} | BUILT_IN_RECOGNIZERS
        for rule in self.rules:
            if not rule.column:
                raise PolicyError("a rule needs a column")
            if rule.anonymization not in declared:
                raise PolicyError(f"rule on {rule.column!r} names undeclared method {rule.anonymization!r}")
            if rule.recognizer not in known:
                raise PolicyError(f"rule on {rule.column!r} names unknown recognizer {rule.recognizer!r}")
        return self

    @staticmethod
    def from_dict(doc: Mapping) -> "Policy":
        """Build and validate a policy from its document form (as parsed from
        YAML or JSON): blocks ``crypto.methods``, ``recognizers`` and ``rules``."""
        crypto = doc.get("crypto") or {}
        methods = tuple(
            Method(m["name"], m.get("algorithm", "SHA-256"), m.get("default_tweak")) for m in crypto.get("methods", [])
        )
        recognizers = tuple(
            Recognizer(r["name"], r.get("type", "regex"), r.get("pattern"), float(r.get("score", 0.8)))
            for r in doc.get("recognizers", []) or []
        )
        rules = []
        for r in doc.get("rules", []) or []:
            extra = set(r) - {"column", "recognizer", "anonymization", "domain_tweak"}
            if extra:
                raise PolicyError(f"rule on {r.get('column')!r} has unknown keys {sorted(extra)}")
            rules.append(Rule(r["column"], r["recognizer"], r["anonymization"], r.get("domain_tweak")))
        return Policy(methods, recognizers, tuple(rules)).validate()


def policy_of(rules: Iterable[Rule], methods: Sequence[Method] | None = None, recognizers: Sequence[Recognizer] = ()) -> Policy:
    """A validated policy from rules; by default it declares discovery's two methods."""
    if methods is None:
        methods = (Method(HASH_METHOD, "SHA-256"), Method(SHAPE_METHOD, "FF1"))
    return Policy(tuple(methods), tuple(recognizers), tuple(rules)).validate()
