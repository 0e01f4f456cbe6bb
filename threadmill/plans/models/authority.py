"""Rank users by the authority of the askers whose questions they answer, as a complement to reputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.operators.graphs import page_rank
from threadmill.operators.skew import salted_join
from threadmill.schemas import ANSWER, QUESTION
from threadmill.sources.tables import read_table


def build_answer_edges(posts: DataFrame) -> DataFrame:
    """Return one directed edge per answer, from the asker to the answerer, excluding self-loops."""
    questions = posts.filter(col("post_type_id") == QUESTION).selectExpr(
        "id as parent_id", "owner_user_id as source"
    )
    answers = posts.filter(col("post_type_id") == ANSWER).selectExpr(
        "parent_id", "owner_user_id as target"
    )
    return (
        salted_join(answers, questions, "parent_id")
        .filter("source <> target")
        .select("source", "target")
    )


def user_authority_rank(
    spark: SparkSession, tables: str, iterations: int = 10
) -> DataFrame:
    """Compute PageRank for every user who has answered, or been answered by, another user. The values sum to 1."""
    return page_rank(
        build_answer_edges(read_table(spark, tables, "site_posts")), iterations
    ).toDF("user_id", "authority")
