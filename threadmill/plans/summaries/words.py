"""Word frequencies and trends in comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
)

from threadmill.functions import all_not_null
from threadmill.functions.text import tag_names, tokens, words
from threadmill.functions.times import month_start
from threadmill.operators.aggregates import count_by, count_items, explode_items
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import top_k_per_group
from threadmill.operators.skew import HotKeys, salted_join
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import materialize
from threadmill.schemas import ANSWER, COMMENTS, QUESTION
from threadmill.sources.dumps import Dump
from threadmill.sources.sinks import write_tsv
from threadmill.sources.tables import (
    deduplicate_comments,
    read_table_repartitioned,
    read_table,
)


def count_words(comments: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in a batch or streaming DataFrame of comments."""
    return count_items(comments, words("text"), "word", "occurrences")


def comment_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count every word in the comment dump."""
    return count_words(Dump.from_table(spark, tables, "comment_dump").records)


@batch_job
def comment_word_count_job(spark: SparkSession, comments: str, output: str) -> Report:
    """Count the words in a comment dump, and write TSV rows of word and count."""
    counters = Counters()
    write_tsv(
        count_words(Dump.from_files(spark, comments, COMMENTS, counters).records),
        output,
    )
    return counters.report()


def get_thread_tags(posts: DataFrame) -> DataFrame:
    """Return the ``tags`` for each ``post_id``. Answers inherit the tags of their parent question."""
    questions = posts.filter(col("post_type_id") == QUESTION).selectExpr(
        "id as parent_id", "tags"
    )
    answers = posts.filter(col("post_type_id") == ANSWER).select("id", "parent_id")
    tagged_posts = (
        salted_join(answers, questions, "parent_id")
        .select("id", "tags")
        .union(questions)
    )
    return tagged_posts.select(
        col("id").alias("post_id"), tag_names("tags").alias("tags")
    )


def top_words_by_tag(
    spark: SparkSession, tables: str, k: int = 10, num_stop_words: int = 200
) -> DataFrame:
    """Return the top ``k`` comment words per tag, excluding the ``num_stop_words`` most frequent site-wide.

    Each comment is tokenized once. Its words are counted under its thread's tags and under a null tag that
    represents the site-wide total.
    """
    raw_comments = read_table(spark, tables, "site_comments")
    comments = deduplicate_comments(raw_comments, "post_id", "text")
    tags = get_thread_tags(read_table(spark, tables, "site_posts"))
    tagged_comments = salted_join(
        comments, tags, "post_id", "left", HotKeys.of(raw_comments, "post_id")
    )
    tagged_comments = tagged_comments.withColumn(
        "tags", expr("array_append(coalesce(tags, array()), null)")
    )
    tag_words = explode_items(
        tagged_comments, words("text"), "word", "tags"
    ).withColumn("tag", explode_outer("tags"))
    counts = materialize(count_by(tag_words, ["tag", "word"], "occurrences"))

    frequency_order = [desc("occurrences"), "word"]
    stop_words = (
        counts.filter("tag is null")
        .orderBy(*frequency_order)
        .limit(num_stop_words)
        .select("word")
    )
    filtered_counts = counts.filter("tag is not null").join(
        broadcast(stop_words), "word", "anti"
    )
    return top_k_per_group(filtered_counts, ["tag"], frequency_order, k).select(
        "tag", "place", "word", "occurrences"
    )


def hot_word_monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Count the comments and distinct users that mention each word in ``hot_words``, per month.

    Redelivered comments are deduplicated only after filtering to the few matches, so no comment text is shuffled.
    """
    comments = read_table_repartitioned(spark, tables, "site_comments").filter(
        all_not_null("text", "creation_date")
    )
    comments_with_month = comments.withColumn(
        "month_start", month_start("creation_date")
    )
    comment_tokens = comments_with_month.select(
        "id", "user_id", "month_start", explode(tokens("text")).alias("word")
    )
    mentions = lookup_join(
        comment_tokens, read_table(spark, tables, "hot_words").distinct(), "word"
    ).distinct()
    return mentions.groupBy("word", "month_start").agg(
        count("*").alias("comment_count"), count_distinct("user_id").alias("user_count")
    )
