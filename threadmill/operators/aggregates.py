"""Grouped aggregations. Map-side partial aggregation means a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode_outer,
    expr,
    percentile,
    sort_array,
    sqrt,
    try_divide,
)

from threadmill.functions import all_not_null


def count_by(df: DataFrame, keys: Sequence[str | Column], count_col: str) -> DataFrame:
    """Count rows per key. Including a value column in ``keys`` produces a histogram."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def explode_items(
    df: DataFrame, array_expr: Column, item_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode an array expression into one row per non-null element, keeping ``passthrough_cols``.

    The array is computed in a separate projection, so the explode stays in whole-stage codegen even if the
    expression does not. A plain ``explode`` would then evaluate it twice in order to filter out empty arrays.
    """
    array_df = df.select(*passthrough_cols, array_expr.alias(item_col))
    return array_df.select(
        *passthrough_cols, explode_outer(item_col).alias(item_col)
    ).filter(col(item_col).isNotNull())


def count_items(
    df: DataFrame, array_expr: Column, item_col: str, count_col: str
) -> DataFrame:
    """Count the occurrences of each element of an array expression across all rows."""
    return count_by(explode_items(df, array_expr, item_col), [item_col], count_col)


def count_items_per_row(
    df: DataFrame, array_col: str, item_col: str, count_col: str
) -> DataFrame:
    """Explode an array column into one row per distinct element, with its count within that array.

    Counts come from run-length encoding the sorted array, so no shuffle is needed.
    """
    passthrough_cols = df.drop(array_col).columns
    run_ends_sql = "filter(sequence(0, array_size(_sorted)), i -> not get(_sorted, i - 1) <=> get(_sorted, i))"
    return (
        df.select(*passthrough_cols, sort_array(array_col).alias("_sorted"))
        .selectExpr("*", f"{run_ends_sql} as _ends")
        .selectExpr("*", "posexplode_outer(_ends) as (_run, _end)")
        .filter("_run > 0")
        .select(
            *passthrough_cols,
            expr("_sorted[_end - 1]").alias(item_col),
            expr("_end - _ends[_run - 1]").alias(count_col),
        )
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(all_not_null(column)).select(column).distinct()


def min_max_count_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``least``, ``greatest`` and ``count`` of a column per key, skipping rows with a null key or value."""
    return (
        df.filter(all_not_null(*keys, value_col))
        .groupBy(*keys)
        .agg(
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
            F.count("*").alias("count"),
        )
    )


def mean_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``count`` and ``mean`` of the non-null values per key. A group or input with none produces no row."""
    means_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("count"), avg(value_col).alias("mean")
    )
    return means_df.filter(col("count") > 0)


def with_overall_mean(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a column's global mean to every row, using a scalar subquery instead of an unpartitioned window."""
    return df.withColumn(output_col, df.agg(avg(value_col)).scalar())


def weighted_median(value_col: str, weight_col: str) -> Column:
    """Return the exact median of a histogram. The aggregation buffer has one entry per distinct value, not per row."""
    return percentile(value_col, 0.5, col(weight_col))


def histogram_statistics(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return ``distinct_values``, ``count``, ``median`` and sample ``stddev`` per key of an integer histogram.

    A value may appear in multiple rows, for example when histograms from several runs are unioned. Sums use
    exact decimals to avoid catastrophic cancellation in the variance.
    """
    merged_df = (
        histogram_df.filter(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(F.sum(weight_col).alias(weight_col))
    )
    decimal_value = col(value_col).cast("decimal(38,0)")
    count = F.sum(weight_col)
    total = F.sum(decimal_value * col(weight_col))
    variance_numerator = (
        count * F.sum(decimal_value * decimal_value * col(weight_col)) - total * total
    )
    return (
        merged_df.filter(col(weight_col) > 0)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("distinct_values"),
            count.alias("count"),
            weighted_median(value_col, weight_col).alias("median"),
            sqrt(
                try_divide(
                    variance_numerator.cast("double"),
                    count.cast("double") * (count - 1),
                )
            ).alias("stddev"),
        )
    )
