"""Column expressions that use only Spark built-in functions, so rows never leave the JVM."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it supports predicate pushdown."""
    return F.expr(" and ".join(f"`{name}` is not null" for name in columns))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Spark inlines a projected expression into every filter it pushes down, but a generator blocks the pushdown.
    """
    return explode(array(expr))


def collection_literal(value: list | dict, schema: str) -> Column:
    """Build an array or map from a single literal. ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), schema)
