"""Gap-based sessionization of events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, when

from threadmill.functions.times import epoch_micros, micros_between
from threadmill.operators.aggregates import min_max_count_by


def sessionize(
    events_df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Split each key's events into sessions wherever inactivity exceeds ``gap``.

    Returns ``session_start``, ``session_end`` and ``count`` for each session. Events in the same time bucket
    of length ``gap`` always share a session, so they are pre-aggregated. The window then processes at most
    one row per key and bucket, even for hot keys.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros < 1:
        raise ValueError("the gap must be positive")
    bucketed_df = events_df.select(
        key, time_col, epoch_micros(time_col).alias("_micros")
    ).withColumn("_slot", col("_micros") - pmod("_micros", lit(gap_micros)))
    window = Window.partitionBy(key).orderBy("_slot")
    idle_micros = micros_between(lag("greatest").over(window), "least")
    return (
        min_max_count_by(bucketed_df, [key, "_slot"], time_col)
        .withColumn("_opens", when(idle_micros <= gap_micros, 0).otherwise(1))
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("least").alias("session_start"),
            F.max("greatest").alias("session_end"),
            F.sum("count").alias("count"),
        )
        .drop("_session")
    )
