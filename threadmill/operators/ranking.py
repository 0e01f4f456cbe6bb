"""Top-k selection and deduplication by key. Each task reduces its own rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from threadmill.functions import ColumnOrName


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows, sorted in a single partition, with their 1-based rank as ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank as ``place``."""

    def limit_per_group(candidates_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return candidates_df.withColumn("place", rank).filter(col("place") <= k)

    # Up to this threshold, Spark already applies the limit in each task before the shuffle.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", spark_partition_id()), *keys, "_task"
        ).drop("_task", "place")
    return limit_per_group(df, *keys)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest ``order_by`` value."""
    return _pick_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by`` value."""
    return _pick_per_key(df, keys, order_by, min_by)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    payload = expr(
        f"struct({', '.join(f'`{name}`' for name in df.columns if name not in keys)})"
    )
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, order_by).alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )
