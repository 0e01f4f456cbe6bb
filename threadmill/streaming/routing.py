"""Streaming jobs that route, filter and join posts and comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    when,
)

from threadmill.functions import prevent_inlining, all_not_null
from threadmill.functions.text import tokens
from threadmill.operators.joins import lookup_join
from threadmill.operators.nesting import collect_sorted_list
from threadmill.plans.layout.folders import bin_names, bin_posts
from threadmill.runtime.counters import Report
from threadmill.runtime.files import exists, find_first_file
from threadmill.runtime.sizing import fits_broadcast
from threadmill.runtime.workspace import new_scratch_path
from threadmill.schemas import COMMENTS, POSTS, USERS
from threadmill.sources.discovery import discover_source
from threadmill.sources.dumps import read_entity
from threadmill.sources.lines import read_words
from threadmill.sources.tables import table_path
from threadmill.streaming.streams import (
    append_transformed,
    append_stream,
    observe_counts,
    deduplicate_stream,
    read_entity_stream,
    read_appended,
    get_state_partitions,
)

MAX_INLINE_WORDS = 5_000

# Salt values per state partition for a hot post's comments. This is part of the checkpoint layout.
_SALTS_PER_PARTITION = 8

# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4

_ALERTS_SCHEMA = (
    "comment_id bigint, post_id bigint, user_id bigint, creation_date timestamp_ntz, "
    "hot_tokens array<string>, reputation bigint"
)
_MATCHES_SCHEMA = (
    "comment_id bigint, post_id bigint, owner_user_id bigint, user_id bigint, "
    "post_time timestamp_ntz, comment_time timestamp_ntz"
)


def stream_bin_posts_job(
    spark: SparkSession, posts: str, output: str, every: str | None = None
) -> Report:
    """Append incoming posts, with all columns, to a table partitioned by bin, and report the count per bin."""
    binned_df = bin_posts(read_entity_stream(spark, posts, POSTS))
    return append_stream(
        observe_counts(binned_df, {name: col("bin") == name for name in bin_names()}),
        output,
        every,
        by=["bin"],
    )


def read_binned_posts(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, f"{POSTS.ddl}, bin string")


def stream_bin_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all site posts and return the contents of each bin."""
    output = new_scratch_path(spark, "post-bins")
    stream_bin_posts_job(spark, table_path(tables, "site_posts"), output)
    return read_binned_posts(spark, output).selectExpr(
        "bin", "id as post_id", "title", "tags"
    )


def _match_words_inline(comments: DataFrame, words: list[str]) -> DataFrame:
    matched_tokens = sort_array(
        array_distinct(F.filter(tokens("text"), lambda token: token.isin(words)))
    )
    return (
        comments.withColumn("hot_tokens", prevent_inlining(matched_tokens))
        .filter(size("hot_tokens") > 0)
        .drop("text")
    )


def _match_words_by_join(comments: DataFrame, words_df: DataFrame) -> DataFrame:
    tokens_df = comments.withColumn(
        "word", explode(array_distinct(tokens("text")))
    ).drop("text")
    matched_df = lookup_join(tokens_df, words_df, "word")
    return matched_df.groupBy(*comments.drop("text").columns).agg(
        collect_sorted_list("word").alias("hot_tokens")
    )


def stream_hot_comment_alerts_job(
    spark: SparkSession,
    comments: str,
    hot_words: str,
    users: str,
    output: str,
    every: str | None = None,
) -> Report:
    """Append one alert, enriched with the author's reputation, per incoming comment that contains a watchlist word.

    A short watchlist is matched inline before deduplication, so only alerts enter the state. A long one is
    joined with each batch instead. If the users table is too large to broadcast, it is first filtered to each
    batch's authors to avoid shuffling it.
    """
    words_df = read_words(spark, hot_words).distinct()
    inline_words = [row.word for row in words_df.limit(MAX_INLINE_WORDS + 1).collect()]
    can_inline = len(inline_words) <= MAX_INLINE_WORDS
    authors_df = read_entity(spark, users, USERS).selectExpr(
        "id as user_id", "reputation"
    )
    comments_df = read_entity_stream(spark, comments, COMMENTS).selectExpr(
        "id as comment_id", "post_id", "user_id", "creation_date", "text"
    )
    can_broadcast_authors = fits_broadcast(authors_df)

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        matched_df = (
            batch_df if can_inline else _match_words_by_join(batch_df, words_df)
        )
        if can_broadcast_authors:
            return matched_df.join(broadcast(authors_df), "user_id", "left")
        batch_authors_df = lookup_join(
            authors_df, matched_df.select("user_id").distinct(), "user_id"
        )
        return lookup_join(matched_df, batch_authors_df, "user_id", "left")

    deduped_df = deduplicate_stream(
        _match_words_inline(comments_df, inline_words) if can_inline else comments_df,
        "comment_id",
    )
    return append_transformed(deduped_df, build_alerts, output, every)


def alerts(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, _ALERTS_SCHEMA)


def stream_hot_comment_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all site comments and return the resulting alerts."""
    output = new_scratch_path(spark, "alerts")
    input_paths = (
        table_path(tables, name)
        for name in ("site_comments", "hot_words", "site_users")
    )
    stream_hot_comment_alerts_job(spark, *input_paths, output)
    return alerts(spark, output)


def _find_hot_posts(
    spark: SparkSession, comments: str, share: float
) -> list[int] | None:
    """Return at most ``1 / share`` post IDs, including every post with more than ``share`` of the table's comments.

    Return None if the input is empty or consists of raw dump lines, which would need an extra parsing pass.
    """
    if (
        find_first_file(spark, comments) is None
        or (source := discover_source(spark, comments, COMMENTS)).has_lines
    ):
        return None
    comments_df = source.as_entity(source.table, COMMENTS).filter(
        all_not_null("post_id")
    )
    return comments_df.freqItems(["post_id"], max(share, _MIN_SUPPORT)).first()[0]


def _build_salt_column(
    spark: SparkSession, comments: str, output: str, every: str | None
) -> Column:
    """Build a comment's salted join key. The salt does not affect the join result, so it may differ between runs.

    An initial backfill, which stops after the backlog, can detect hot posts up front and salts only those.
    Other runs salt every post, since detecting skew would require knowing future comments or rereading earlier ones.
    """
    num_salts = _SALTS_PER_PARTITION * get_state_partitions(spark, output)
    salt = pmod(F.hash("comment_id"), lit(num_salts))
    is_backfill = every is None and not exists(spark, f"{output}/checkpoint")
    if (
        is_backfill
        and (hot_post_ids := _find_hot_posts(spark, comments, 1 / num_salts))
        is not None
    ):
        salt = when(col("post_id").isin(hot_post_ids), salt).otherwise(0)
    return concat_ws("/", "post_id", salt)


def stream_post_comment_join_job(
    spark: SparkSession,
    posts: str,
    comments: str,
    output: str,
    every: str | None = None,
) -> Report:
    """Append each comment made within 24 hours after its post, regardless of which arrives first.

    The join key is salted to spread a hot post's comments across all state partitions. Each post is replicated once
    per salted key seen, so a hot post reaches every partition while no post has more replicas than comments.
    """
    posts_df = read_entity_stream(spark, posts, POSTS).filter(
        all_not_null("creation_date")
    )
    posts_df = posts_df.selectExpr(
        "id as post_id", "owner_user_id", "creation_date as post_time"
    )
    comments_df = read_entity_stream(spark, comments, COMMENTS).filter(
        all_not_null("post_id", "creation_date")
    )
    comments_df = comments_df.selectExpr(
        "id as comment_id", "post_id", "user_id", "creation_date as comment_time"
    )
    comments_df = comments_df.withColumn(
        "piece", _build_salt_column(spark, comments, output, every)
    )
    salted_posts_df = (
        deduplicate_stream(comments_df.select("piece", "post_id"), "piece")
        .join(posts_df, "post_id")
        .drop("post_id")
    )
    matches_df = (
        deduplicate_stream(comments_df, "comment_id")
        .join(salted_posts_df, "piece")
        .filter("comment_time between post_time and post_time + interval 24 hours")
        .drop("piece")
    )
    return append_stream(
        observe_counts(matches_df, {"matches": lit(True)}), output, every
    )


def early_comments(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, _MATCHES_SCHEMA)


def stream_post_comment_join(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all site posts and comments, and return the comments made within 24 hours after their post."""
    output = new_scratch_path(spark, "early-comments")
    stream_post_comment_join_job(
        spark,
        table_path(tables, "site_posts"),
        table_path(tables, "site_comments"),
        output,
    )
    return early_comments(spark, output)
