"""Exact quantiles for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, pmod, when

from threadmill.functions import all_not_null


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: int = 2**20,
) -> DataFrame:
    """Compute the ``count`` and the named, linearly interpolated quantiles of an integer column per non-null key.

    Values are counted in fixed-width buckets. Cumulative counts identify the buckets that contain the target
    ranks, and only those are examined. A task therefore processes either one row per bucket of a group or
    the distinct values of one bucket, and neither grows with the size of the group.
    """
    counts_df = (
        df.filter(all_not_null(*keys, value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    counts_df = counts_df.withColumn(
        "_band", col(value_col) - pmod(value_col, lit(bucket_width))
    )

    buckets_df = counts_df.groupBy(*keys, "_band").agg(F.sum("_copies").alias("_size"))
    window = Window.partitionBy(*keys)
    buckets_df = buckets_df.withColumns(
        {
            "_before": F.sum("_size").over(window.orderBy("_band")) - col("_size"),
            "count": F.sum("_size").over(window),
        }
    )

    ranks = {
        name: (col("count") - 1) * quantile for name, quantile in quantiles.items()
    }
    contains_rank = (
        (ceil(rank) >= col("_before")) & (floor(rank) < col("_before") + col("_size"))
        for rank in ranks.values()
    )
    ranked_df = counts_df.join(
        buckets_df.filter(reduce(or_, contains_rank)), [*keys, "_band"]
    ).withColumn(
        "_up_to",
        col("_before")
        + F.sum("_copies").over(Window.partitionBy(*keys, "_band").orderBy(value_col)),
    )

    def interpolate(rank: Column) -> Column:
        low, high = (
            F.min(when(col("_up_to") > round_fn(rank), col(value_col)))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * (rank - floor(rank))

    return ranked_df.groupBy(*keys, "count").agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items())
    )
