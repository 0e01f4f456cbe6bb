"""Synthetic comment generation for load tests."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from threadmill.functions import collection_literal, all_not_null
from threadmill.functions.hashing import seeded_randint
from threadmill.operators.nesting import collect_sorted_list
from threadmill.runtime.sizing import estimate_row_bytes

# Exclusive upper bound of each numeric column, maximum words per comment, and the timestamp range.
NUMBER_BOUNDS = {
    "id": 1_000_000_000,
    "post_id": 100_000_000,
    "user_id": 1_000_000,
    "score": 15_000,
}
MAX_WORDS = 30
FIRST_TIME = datetime(2010, 1, 1)
END_TIME = datetime(2014, 1, 1)

MAX_INLINE_BYTES = 4 * 2**20
_ROWS_PER_PARTITION = 1_000_000


def synthetic_comments(
    words_df: DataFrame,
    num_tasks: int,
    records_per_task: int,
    seed: int,
    max_inline_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Generate ``num_tasks`` series of comments, keyed by ``task`` and ``record_no``, with text sampled from ``word``.

    Every value is a hash of the seed, row and column, so the output is independent of partitioning and a
    long series can span many partitions. A word list of at most ``max_inline_bytes`` is inlined as a
    literal to avoid a shuffle; a larger one is joined.
    """
    if num_tasks < 1 or records_per_task < 0:
        raise ValueError(
            "there must be at least one task, and the number of records cannot be negative"
        )
    spark = words_df.sparkSession
    words_df = words_df.select("word").filter(all_not_null("word"))
    word_count, word_bytes = words_df.agg(
        count("*"), F.sum(estimate_row_bytes(words_df))
    ).first()
    if not word_count:
        raise ValueError("the word list is empty")

    def random_int(bound: int, salt: str | Column) -> Column:
        return seeded_randint(bound, seed, "task", "record_no", lit(salt))

    num_rows = num_tasks * records_per_task
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_PARTITION)
    )
    df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        f"int(id div {max(records_per_task, 1)}) as task",
        f"id % {max(records_per_task, 1)} + 1 as record_no",
    )
    positions = sequence(lit(0), random_int(MAX_WORDS, "length").cast("int"))
    if word_bytes <= max_inline_bytes:
        words = [
            row.word
            for row in words_df.orderBy(xxhash64("word"), "word")
            .limit(word_count)
            .collect()
        ]
        vocabulary = collection_literal(words, "array<string>")
        df = df.withColumn(
            "words",
            transform(
                positions,
                lambda pos: vocabulary[random_int(word_count, pos).cast("int")],
            ),
        )
    else:
        sampled_df = df.withColumn("slot", explode(positions)).withColumn(
            "place", random_int(word_count, col("slot"))
        )
        sampled_df = sampled_df.join(_index_words(words_df), "place")
        df = sampled_df.groupBy("task", "record_no").agg(
            collect_sorted_list("word", "slot").alias("words")
        )

    offset_ms = random_int((END_TIME - FIRST_TIME) // timedelta(milliseconds=1), "time")
    return df.select(
        "task",
        "record_no",
        *(random_int(bound, name).alias(name) for name, bound in NUMBER_BOUNDS.items()),
        (
            expr(f"timestamp_ntz'{FIRST_TIME}'")
            + offset_ms * expr("interval 1 millisecond")
        ).alias("creation_date"),
        array_join("words", " ").alias("text"),
    )


def _index_words(words_df: DataFrame) -> DataFrame:
    """Assign each word a zero-based index (``place``) in hash order, bucketing by the hash's high bits."""
    bucketed_df = words_df.withColumn("hash", xxhash64("word")).withColumn(
        "shelf", shiftright("hash", 52)
    )
    offsets_df = bucketed_df.groupBy("shelf").count()
    offsets_df = offsets_df.select(
        "shelf",
        (F.sum("count").over(Window.orderBy("shelf")) - col("count")).alias("start"),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("shelf").orderBy("hash", "word")) - 1
    )
    return bucketed_df.join(offsets_df, "shelf").select(
        "word", (col("start") + index_in_bucket).alias("place")
    )
