"""User statistics: location, activity counts and comment sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from threadmill.functions import all_not_null
from threadmill.functions.places import state_label
from threadmill.operators.aggregates import (
    count_by,
    distinct_values,
    min_max_count_by,
    weighted_median,
    with_overall_mean,
)
from threadmill.operators.sessions import sessionize
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.schemas import ANSWER, COMMENTS, QUESTION, USERS
from threadmill.sources.dumps import Dump
from threadmill.sources.sinks import write_tsv
from threadmill.sources.tables import deduplicate_comments, read_table

SESSION_GAP = timedelta(minutes=30)


def comment_spans(comments: DataFrame) -> DataFrame:
    """Return each user's first and last comment time and comment count, for batch or streaming input."""
    return min_max_count_by(comments, ["user_id"], "creation_date").toDF(
        "user_id", "first_time", "last_time", "comment_count"
    )


def user_comment_span(spark: SparkSession, tables: str) -> DataFrame:
    """Return each user's first and last comment time and comment count in the dump."""
    return comment_spans(Dump.from_table(spark, tables, "comment_dump").records)


@batch_job
def user_comment_span_job(spark: SparkSession, comments: str, output: str) -> Report:
    """Write TSV rows of user id, first and last comment time, and comment count for a comment dump."""
    counters = Counters()
    write_tsv(
        comment_spans(Dump.from_files(spark, comments, COMMENTS, counters).records),
        output,
    )
    return counters.report()


def distinct_commenters(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct user ids in the comment dump."""
    return distinct_values(
        Dump.from_table(spark, tables, "comment_dump").records, "user_id"
    )


@batch_job
def distinct_commenters_job(spark: SparkSession, comments: str, output: str) -> Report:
    """Write the distinct user ids in a comment dump, one per line."""
    counters = Counters()
    write_tsv(
        distinct_values(
            Dump.from_files(spark, comments, COMMENTS, counters).records, "user_id"
        ),
        output,
    )
    return counters.report()


def state_counts(users: DataFrame) -> DataFrame:
    return count_by(users, [state_label("location").alias("state")], "user_count")


def count_users_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Count the dump's users by the US state parsed from their location."""
    return state_counts(Dump.from_table(spark, tables, "user_dump").records)


@batch_job
def count_users_by_state_job(spark: SparkSession, users: str) -> Report:
    """Count a dump's users by US state. There are at most 52 labels, so the report is the only output."""
    counters = Counters()
    counts = state_counts(
        Dump.from_files(spark, users, USERS, counters).records
    ).collect()
    return dict(sorted(counts)) | counters.report()


def count_posts_by_owner(posts: DataFrame) -> DataFrame:
    """Return the ``post_count`` for each non-null ``owner_user_id``."""
    return count_by(
        posts.filter(all_not_null("owner_user_id")), ["owner_user_id"], "post_count"
    )


def posts_per_owner(spark: SparkSession, tables: str) -> DataFrame:
    """Return each owner's post count along with the mean across all owners."""
    return with_overall_mean(
        count_posts_by_owner(read_table(spark, tables, "site_posts")),
        "post_count",
        "mean_posts",
    )


def join_user_activity(
    users: DataFrame, posts: DataFrame, comment_stats: DataFrame
) -> DataFrame:
    """Join each user's reputation, question and answer counts with per-user stats that include ``comment_count``."""
    post_counts = posts.groupBy(col("owner_user_id").alias("user_id")).agg(
        count_if(col("post_type_id") == QUESTION).alias("question_count"),
        count_if(col("post_type_id") == ANSWER).alias("answer_count"),
    )
    return (
        users.selectExpr("id as user_id", "reputation")
        .join(post_counts, "user_id", "left")
        .join(comment_stats, "user_id", "left")
        .fillna(0, ["question_count", "answer_count", "comment_count"])
    )


def user_activity_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row of question, answer and comment statistics per user, aggregating before the joins."""
    comments = read_table(spark, tables, "site_comments")
    comment_stats = (
        deduplicate_comments(
            comments, "user_id", "creation_date", length("text").alias("length")
        )
        .groupBy("user_id", "length")
        .agg(
            count("*").alias("count"),
            F.min("creation_date").alias("first"),
            F.max("creation_date").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("comment_count"),
            F.min("first").alias("first_comment"),
            F.max("last").alias("last_comment"),
            weighted_median("length", "count").alias("median_length"),
        )
    )
    return join_user_activity(
        read_table(spark, tables, "site_users"),
        read_table(spark, tables, "site_posts"),
        comment_stats,
    )


def user_comment_sessions(
    spark: SparkSession, tables: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's comments. A session ends after more than ``gap`` of inactivity."""
    comments = deduplicate_comments(
        read_table(spark, tables, "site_comments"), "user_id", "creation_date"
    )
    return sessionize(comments, "user_id", "creation_date", gap).withColumnRenamed(
        "count", "comment_count"
    )
