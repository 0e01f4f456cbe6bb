"""Streaming aggregations over comments. They use the same aggregates as their batch counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from threadmill.functions import all_not_null
from threadmill.functions.times import hour_start
from threadmill.operators.aggregates import mean_by
from threadmill.plans.summaries.users import comment_spans
from threadmill.plans.summaries.words import count_words
from threadmill.runtime.counters import Report
from threadmill.runtime.workspace import new_scratch_path
from threadmill.schemas import COMMENTS
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.tables import table_path
from threadmill.streaming.streams import (
    deduplicate_stream,
    read_entity_stream,
    upsert_stream,
)


def get_word_count_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/table", "word string, occurrences bigint", ["word"]
    )


def stream_word_count_job(
    spark: SparkSession, comments: str, output: str, every: str | None = None
) -> Report:
    """Maintain a table of word counts over incoming comments. Redelivered comments are counted again."""
    counts_df = count_words(read_entity_stream(spark, comments, COMMENTS))
    return upsert_stream(counts_df, get_word_count_table(spark, output), output, every)


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all site comments and return the word counts."""
    output = new_scratch_path(spark, "word-counts")
    stream_word_count_job(spark, table_path(tables_dir, "site_comments"), output)
    return get_word_count_table(spark, output).read()


def get_comment_span_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "user_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, comment_count bigint"
    return KeyedTable(spark, f"{output}/table", schema, ["user_id"])


def stream_user_comment_span_job(
    spark: SparkSession, comments: str, output: str, every: str | None = None
) -> Report:
    """Maintain each user's first and last comment timestamps and comment count, deduplicating by comment ID."""
    comments_df = read_entity_stream(spark, comments, COMMENTS).select(
        "id", "user_id", "creation_date"
    )
    valid_df = comments_df.filter(all_not_null("user_id", "creation_date"))
    return upsert_stream(
        comment_spans(deduplicate_stream(valid_df, "id")),
        get_comment_span_table(spark, output),
        output,
        every,
    )


def stream_user_comment_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all site comments and return each user's first and last comment timestamps and comment count."""
    output = new_scratch_path(spark, "comment-spans")
    stream_user_comment_span_job(spark, table_path(tables_dir, "site_comments"), output)
    return get_comment_span_table(spark, output).read()


def get_hourly_length_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "hour_start timestamp_ntz, comment_count bigint, mean_length double"
    return KeyedTable(spark, f"{output}/table", schema, ["hour_start"])


def stream_hourly_comment_length_job(
    spark: SparkSession, comments: str, output: str, every: str | None = None
) -> Report:
    """Maintain the comment count and mean length for each hourly window. Late comments update past windows."""
    valid_df = read_entity_stream(spark, comments, COMMENTS).filter(
        all_not_null("text", "creation_date")
    )
    lengths_df = valid_df.select(
        hour_start("creation_date").alias("hour_start"), length("text").alias("length")
    )
    hourly_df = mean_by(lengths_df, ["hour_start"], "length").toDF(
        "hour_start", "comment_count", "mean_length"
    )
    return upsert_stream(
        hourly_df, get_hourly_length_table(spark, output), output, every
    )


def stream_hourly_comment_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all site comments and return the comment count and mean length for each hourly window."""
    output = new_scratch_path(spark, "hourly-lengths")
    stream_hourly_comment_length_job(
        spark, table_path(tables_dir, "site_comments"), output
    )
    return get_hourly_length_table(spark, output).read()
