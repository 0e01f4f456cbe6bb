"""Salted joins for skewed data, where a few hot keys account for most of the rows.

Adaptive query execution splits a skewed partition only on the preserved side of a join, never in a full outer
join, and not when the other side has just been aggregated by the join key. Salting has none of these limitations.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from threadmill.runtime.sizing import get_shuffle_partitions, sample_for_skew

LEFT_SALT = "_left_piece"
RIGHT_SALT = "_right_piece"

# Keys beyond this limit each account for under 0.2% of the rows and are joined without salting.
_MAX_HOT_KEYS = 500
_MIN_SAMPLE_COUNT = 10
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Hot keys known to occur in a DataFrame, each mapped to its number of salt buckets."""

    pieces: Mapping[Any, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by sampling, unless the input is too small for skew to matter."""
        return cls.in_sample(sample_for_skew(df.select(key)), key)

    @classmethod
    def in_sample(
        cls, sample_df: DataFrame | None, key: str, num_partitions: int | None = None
    ) -> HotKeys:
        """Find the keys in a sample that would each fill more than half a partition."""
        if sample_df is None:
            return cls()
        num_partitions = num_partitions or get_shuffle_partitions(
            sample_df.sparkSession
        )
        counts_df = sample_df.rollup(key).agg(
            count("*").alias("_rows"), grouping(key).alias("_is_total")
        )
        top_counts = (
            counts_df.orderBy(desc("_is_total"), desc("_rows"))
            .limit(_MAX_HOT_KEYS + 1)
            .collect()
        )
        load_by_key = {
            row[0]: row[1] * num_partitions / top_counts[0][1]
            for row in top_counts[1:]
            if row[1] >= _MIN_SAMPLE_COUNT
        }
        return cls(
            {
                value: 2 ** math.ceil(math.log2(load * _SALTS_PER_PARTITION))
                for value, load in load_by_key.items()
                if load > 0.5
            }
        )

    def contains(self, key: str) -> Column:
        return coalesce(
            col(key).isin([value for value in self.pieces if value is not None]),
            lit(False),
        )

    def split(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets. Hashing the partition ID spreads out exact duplicates."""
        if not self:
            return df.withColumn(salt_col, lit(0))
        hash_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, AtomicType)
        ]
        salt_count = when(col(key).isNull(), self.pieces.get(None, 1)).otherwise(
            self._piece_count(key)
        )
        salt = pmod(xxhash64(spark_partition_id(), *hash_cols), salt_count).cast("int")
        return df.withColumn(salt_col, when(salt_count > 1, salt).otherwise(0))

    def replicate(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Replicate each row from the other side of the join across all of its key's salt buckets."""
        if not self:
            return df.withColumn(salt_col, lit(0))
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self._piece_count(key) - 1))
        )

    def _piece_count(self, key: str) -> Column:
        keys_by_salt_count = defaultdict(list)
        for value, salt_count in self.pieces.items():
            if value is not None:
                keys_by_salt_count[salt_count].append(value)
        count_expr = lit(1)
        for salt_count, values in keys_by_salt_count.items():
            count_expr = when(col(key).isin(values), salt_count).otherwise(count_expr)
        return count_expr


NO_HOT_KEYS = HotKeys()


@dataclass(frozen=True)
class SaltingPlan:
    """Salting strategy for both sides of a join. A key that is hot on both sides gets a grid of salt buckets."""

    key: str
    left_hot: HotKeys
    right_hot: HotKeys

    @property
    def columns(self) -> list[str]:
        return [self.key, LEFT_SALT, RIGHT_SALT]

    def left(self, df: DataFrame) -> DataFrame:
        return self.right_hot.replicate(
            self.left_hot.split(df, self.key, LEFT_SALT), self.key, RIGHT_SALT
        )

    def right(self, df: DataFrame) -> DataFrame:
        return self.left_hot.replicate(
            self.right_hot.split(df, self.key, RIGHT_SALT), self.key, LEFT_SALT
        )

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join two salted DataFrames.

        A hot key is known to have rows, so a replica with no match in its salt bucket is dropped rather than
        returned as an unmatched row.
        """
        joined_df = left.withColumn("_in_left", lit(True)).join(
            right.withColumn("_in_right", lit(True)), self.columns, how
        )
        if how in ("right", "full"):
            joined_df = joined_df.filter(
                col("_in_left").isNotNull() | ~self.left_hot.contains(self.key)
            )
        if how in ("left", "full"):
            joined_df = joined_df.filter(
                col("_in_right").isNotNull() | ~self.right_hot.contains(self.key)
            )
        return joined_df.drop(LEFT_SALT, RIGHT_SALT, "_in_left", "_in_right")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_hot: HotKeys | None = None,
    right_hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return the same rows as ``left.join(right, key, how)``, salting hot keys to spread them across tasks.

    ``how`` can be inner, left, right or full; semi and anti are also supported if the right side has no hot keys.
    The left side is sampled for hot keys unless ``left_hot`` is provided.
    """
    if right_hot and how in ("semi", "anti"):
        raise ValueError(f"a {how} join needs only the distinct keys of its right side")
    if left_hot is None:
        left_hot = HotKeys.of(left, key)
    if not left_hot and not right_hot:
        return left.join(right, key, how)
    plan = SaltingPlan(key, left_hot, right_hot)
    return plan.join(plan.left(left), plan.right(right), how)
