"""Upserts of changed rows into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

OUTCOMES = INSERTED, UPDATED, UNCHANGED, UNTOUCHED = (
    "inserted",
    "updated",
    "unchanged",
    "untouched",
)


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing matched rows in full and inserting the rest.

    Keys must be unique and non-null on both sides. The ``outcome`` column records what happened to each row.
    """
    values = struct(*target.drop(key).columns)
    old, new = col("_old"), col("_new")
    outcome = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), UNTOUCHED)
        .when(old.eqNullSafe(new), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        target.select(key, values.alias("_old"))
        .join(changes.select(key, values.alias("_new")), key, "full")
        .select(key, coalesce(new, old).alias("_row"), outcome.alias("outcome"))
        .select(key, "_row.*", "outcome")
    )
