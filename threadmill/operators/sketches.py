"""Approximate aggregations using sketches whose size is independent of the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from threadmill.functions import all_not_null

# 2^14 registers take 16 kB and give a standard error of 0.8%.
_REGISTER_BITS = 14

# The frequent-items sketch has a maximum error of this factor * stream length / number of counters.
_ERROR_PER_COUNTER = 3.5

# With this fanout, the sketches from a million tasks are merged in groups of a thousand.
_MERGE_FANOUT = 1_000


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Compute the exact ``row_count`` and a mergeable HyperLogLog sketch (``summary``) of the values per key."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(value_col, _REGISTER_BITS).alias("summary"),
    )


def estimate_distinct(
    sketches_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Merge sketches into coarser groups and estimate the distinct count of each group."""
    return sketches_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("summary")).alias(output_col),
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the exact ``count`` and a percentile per key and ``pct``, with a rank error of at most ``rank_error``."""
    percentiles = percentile_approx(
        value_col, [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    aggregated_df = df.groupBy(*keys).agg(
        count(value_col).alias("count"), percentiles.alias(value_col)
    )
    return aggregated_df.withColumn("pct", lit(list(percents))).select(
        *keys, "count", inline(arrays_zip("pct", value_col))
    )


def frequent_items(df: DataFrame, item_col: str, min_share: float) -> DataFrame:
    """Find the items that make up at least ``min_share`` of the rows, with a count ``estimate`` and exact ``total``.

    The estimation error is below one fifth of ``min_share``, so there are no false negatives, and no item
    below 60% of that share is reported. Each task shuffles one sketch instead of all its distinct items,
    and the sketches are merged in a two-level tree so that no task receives all of them.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    max_error = min_share / 5
    num_counters = math.ceil(_ERROR_PER_COUNTER / max_error)
    max_items = math.ceil(1 / (min_share - 2 * max_error))
    branch_id = pmod(spark_partition_id(), lit(_MERGE_FANOUT))
    partial_sketches_df = (
        df.filter(all_not_null(item_col))
        .withColumn("_branch", branch_id)
        .groupBy("_branch")
        .agg(
            expr(f"approx_top_k_accumulate(`{item_col}`, {num_counters}) as sketch"),
            count("*").alias("total"),
        )
    )
    # Group on an always-true condition: a global aggregation would fail in every task that has no sketch.
    merged_df = partial_sketches_df.groupBy(col("_branch") >= 0).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
        F.sum("total").alias("total"),
    )
    top_items_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items}))", "total"
    )
    return top_items_df.toDF(item_col, "estimate", "total").filter(
        col("estimate") >= col("total") * (min_share - max_error)
    )
