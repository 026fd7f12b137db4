"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside higher-order functions (``transform``, ``aggregate``, ...) Spark
    evaluates the lambda interpreted and recomputes every repeated
    sub-expression at each use; a lambda variable is computed once. Binding a
    costly value (a regex result, a digest) this way keeps it to one
    evaluation however often ``body`` reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)
