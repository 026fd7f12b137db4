"""Regular-expression dialect helpers.

Detector patterns are written in the common Python/RE2 style where ``\\b`` is an
ASCII word boundary and ``\\d`` an ASCII digit. Spark evaluates them with
``java.util.regex``, whose ``\\b`` also treats non-ASCII letters such as ``ñ`` as
word characters on the JDKs Spark runs on. :func:`to_java` rewrites the boundary
into explicit ASCII look-arounds so that a pattern finds the same matches on
every engine.
"""

from __future__ import annotations

_WORD = "[A-Za-z0-9_]"
ASCII_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
ASCII_NON_BOUNDARY = f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))"


def to_java(pattern: str) -> str:
    """Return ``pattern`` with ``\\b`` and ``\\B`` outside character classes
    replaced by ASCII look-arounds, and Python's ``(?P<name>`` groups renamed to
    Java's ``(?<name>``. Everything else is passed through unchanged."""
    out: list[str] = []
    i, n = 0, len(pattern)
    in_class = False
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            if not in_class and nxt == "b":
                out.append(ASCII_BOUNDARY)
            elif not in_class and nxt == "B":
                out.append(ASCII_NON_BOUNDARY)
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
            out.append(ch)
            i += 1
            continue
        if ch == "[":
            in_class = True
            out.append(ch)
            # A ']' right after '[' or '[^' is a literal member of the class.
            j = i + 1
            if j < n and pattern[j] == "^":
                out.append("^")
                j += 1
            if j < n and pattern[j] == "]":
                out.append("]")
                j += 1
            i = j
            continue
        if pattern.startswith("(?P<", i):
            out.append("(?<")
            i += 4
            continue
        out.append(ch)
        i += 1
    return "".join(out)
