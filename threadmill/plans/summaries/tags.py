"""Tag statistics: time to first answer and user overlap between tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, zeroifnull

from threadmill.functions import all_not_null
from threadmill.functions.text import tag_names
from threadmill.functions.times import MICROS_PER_SECOND, micros_between
from threadmill.operators.aggregates import count_items
from threadmill.operators.cooccurrence import overlap_matrix
from threadmill.operators.quantiles import exact_quantiles
from threadmill.operators.skew import salted_join
from threadmill.schemas import ANSWER, QUESTION
from threadmill.sources.tables import read_table

# Ten years span about 500,000 buckets, and each bucket holds about as many distinct millisecond values.
_DELAY_BUCKET_MICROS = 600 * MICROS_PER_SECOND


def answer_delay_percentiles_by_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median and 90th percentile of time to first answer for each tag.

    Answers created before their question are ignored.
    """
    posts = read_table(spark, tables, "site_posts").filter(
        all_not_null("creation_date")
    )
    questions = posts.filter(col("post_type_id") == QUESTION).selectExpr(
        "id as parent_id", "creation_date as asked", "tags"
    )
    answers = posts.filter(col("post_type_id") == ANSWER).selectExpr(
        "parent_id", "creation_date as answered"
    )
    delays = (
        salted_join(answers, questions, "parent_id")
        .filter("answered >= asked")
        .groupBy("parent_id", "asked", "tags")
        .agg(F.min("answered").alias("answered"))
        .select(
            explode(tag_names("tags")).alias("tag"),
            micros_between("asked", "answered").alias("delay"),
        )
    )
    quantiles = exact_quantiles(
        delays, ["tag"], "delay", {"median": 0.5, "p90": 0.9}, _DELAY_BUCKET_MICROS
    )
    return (
        count_items(questions, tag_names("tags"), "tag", "question_count")
        .join(quantiles, "tag", "left")
        .select(
            "tag",
            "question_count",
            zeroifnull("count").alias("answered_count"),
            (col("median") / MICROS_PER_SECOND).alias("median_seconds"),
            (col("p90") / MICROS_PER_SECOND).alias("p90_seconds"),
        )
    )


def cross_compare_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Count the shared askers for every pair of tags. Output size scales with the number of tags, not posts."""
    questions = read_table(spark, tables, "site_posts").filter(
        col("post_type_id") == QUESTION
    )
    tag_askers = questions.select(
        explode(tag_names("tags")).alias("tag"), "owner_user_id"
    )
    matrix = overlap_matrix(tag_askers, "tag", "owner_user_id")
    return matrix.toDF(
        "left_tag", "right_tag", "left_askers", "right_askers", "shared_askers"
    )
