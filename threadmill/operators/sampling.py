"""Deterministic sampling that depends only on the seed and row IDs, not on input partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadmill.functions.hashing import seeded_uniform, seeded_hash
from threadmill.operators.aggregates import count_by
from threadmill.operators.ranking import top_k_per_group


def sample_fraction(
    df: DataFrame, id_col: str, fraction: float, seed: int
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not isinstance(fraction, (int, float)) or not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be a number from 0 to 1, not {fraction!r}")
    return df.filter(seeded_uniform(seed, id_col) < fraction)


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per non-null group (all rows of smaller groups) and add ``group_size``."""
    sampled_df = top_k_per_group(
        df, [group_col], [seeded_hash(seed, id_col), id_col], size
    ).drop("place")
    return sampled_df.join(count_by(df, [group_col], "group_size"), group_col)
