"""Membership filtering with persisted Bloom filters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadmill.functions.text import tokens
from threadmill.operators.bloom import DEFAULT_RATE, BloomFilter
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, JobFailed, Report
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import Dump
from threadmill.sources.lines import read_words
from threadmill.sources.sinks import write_lines
from threadmill.sources.tables import read_table


def bloom_train_commenters(spark: SparkSession, tables: str) -> DataFrame:
    """Save a Bloom filter of commenter ids and test every user for membership in the reloaded filter."""
    trained_filter = BloomFilter.train(
        read_table(spark, tables, "site_comments"), "user_id"
    )
    saved_filter = trained_filter.save(new_scratch_path(spark, "commenter-filter"))
    users_df = read_table(spark, tables, "site_users").selectExpr("id as user_id")
    return saved_filter.mark(users_df, "user_id").withColumns(
        {
            "bit_count": lit(saved_filter.shape.bit_count).cast("bigint"),
            "hash_count": lit(saved_filter.shape.hash_count),
        }
    )


@batch_job
def bloom_train_job(
    spark: SparkSession,
    keys: str,
    output: str,
    expected_keys: int | None = None,
    rate: float = DEFAULT_RATE,
    column: str = "word",
) -> Report:
    """Train and save a Bloom filter from plain or gzip files with one key per line, or from a table's ``column``."""
    return (
        BloomFilter.train(read_words(spark, keys, column), column, expected_keys, rate)
        .save(output)
        .describe()
    )


@batch_job
def bloom_extend_job(
    spark: SparkSession,
    saved_filter: str,
    keys: str,
    output: str,
    max_rate: float = 0.05,
    column: str = "word",
) -> Report:
    """Save a copy of a Bloom filter with additional keys and report its false-positive rate.

    A filter cannot be resized, so reserve capacity with bloom-train's expected keys. If the rate would exceed
    ``max_rate``, the job fails and nothing is saved.
    """
    extended_filter = BloomFilter.load(spark, saved_filter).extended(
        read_words(spark, keys, column), column
    )
    extended_filter = replace(
        extended_filter, blocks=materialize(extended_filter.blocks)
    )
    report = extended_filter.describe() | {
        "false_positive_rate": extended_filter.false_positive_rate()
    }
    if report["false_positive_rate"] > max_rate:
        raise JobFailed(report | {"overfull": "train a larger filter"})
    extended_filter.save(output)
    return report


def filter_watchlist_comments(
    comments: Dump, watchlist_filter: BloomFilter
) -> DataFrame:
    """Return lines whose text has a token that passes the Bloom filter, with the first match as ``matched_token``."""
    texts_df = comments.records.select("line_no", "line", "text")
    return watchlist_filter.screen_any(texts_df, tokens("text"), "matched_token").drop(
        "text"
    )


def bloom_filter_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dump's comments that probably contain a watchlist word. There are no false negatives."""
    watchlist_filter = BloomFilter.train(
        read_table(spark, tables, "hot_words"), "word"
    ).save(new_scratch_path(spark, "word-filter"))
    return filter_watchlist_comments(
        Dump.from_table(spark, tables, "comment_dump"), watchlist_filter
    )


@batch_job
def bloom_filter_comments_job(
    spark: SparkSession, comments: str, output: str, saved_filter: str
) -> Report:
    """Write the comment dump lines that probably contain a word from a saved Bloom filter."""
    counters = Counters()
    matched_df = filter_watchlist_comments(
        Dump.from_files(spark, comments, COMMENTS, counters),
        BloomFilter.load(spark, saved_filter),
    )
    write_lines(counters.watch_all(matched_df, "kept"), output)
    return counters.report()
