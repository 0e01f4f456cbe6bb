"""Row-level filtering and routing. None of these operators shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from threadmill.functions.text import trim_text


def grep(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Return the rows whose trimmed text fully matches a Java regular expression."""
    return df.filter(trim_text(column).rlike(rf"\A(?:{pattern})\z"))


def add_text_key(df: DataFrame, key: Column, output_col: str = "key_text") -> DataFrame:
    """Add the key as a string column and drop the rows where it is null or empty."""
    return df.withColumn(output_col, key.cast("string")).filter(col(output_col) != "")


def first_failed_check(checks: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first check that is false or null, or ``default`` if all checks pass."""
    failures = (when(~check.eqNullSafe(True), name) for name, check in checks.items())
    return coalesce(*failures, lit(default))


def route(
    df: DataFrame, rules: Mapping[str, Column], output_col: str = "bin"
) -> DataFrame:
    """Emit each row once per matching rule, with the rule's name in ``output_col``."""
    candidates = array(*(when(condition, label) for label, condition in rules.items()))
    return df.withColumn(output_col, explode(candidates)).filter(
        col(output_col).isNotNull()
    )
