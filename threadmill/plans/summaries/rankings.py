"""Top-k rankings. Every ordering includes a tiebreaker, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    max_by,
    zeroifnull,
)

from threadmill.functions import prevent_inlining, all_not_null
from threadmill.functions.places import extract_us_state
from threadmill.functions.text import tag_names
from threadmill.operators.ranking import top_k, top_k_per_group
from threadmill.operators.skew import salted_join
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.schemas import ANSWER, QUESTION, USERS
from threadmill.sources.dumps import Dump
from threadmill.sources.sinks import write_lines
from threadmill.sources.tables import read_table


def get_top_users_by_reputation(users: Dump, k: int) -> DataFrame:
    """Return the top ``k`` users by reputation, using each user's latest valid record.

    Only numeric columns are shuffled. Raw lines are then joined back on line number, without reparsing.
    """
    valid_users = users.records.filter("id is not null and reputation >= 0")
    latest = valid_users.groupBy(col("id").alias("user_id")).agg(
        max_by("reputation", "line_no").alias("reputation"),
        F.max("line_no").alias("line_no"),
    )
    top_users = top_k(latest, [desc("reputation"), "user_id"], k)
    return users.lines.join(broadcast(top_users), "line_no").select(
        "place", "user_id", "reputation", "line"
    )


def top_users_by_reputation(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Return the dump's top ``k`` users by reputation, with their raw lines."""
    return get_top_users_by_reputation(Dump.from_table(spark, tables, "user_dump"), k)


@batch_job
def top_users_by_reputation_job(
    spark: SparkSession, users: str, output: str, k: int = 10
) -> Report:
    """Write the raw lines of a dump's top ``k`` users to a single file, in descending order of reputation."""
    counters = Counters()
    top_users = get_top_users_by_reputation(
        Dump.from_files(spark, users, USERS, counters, numbered=True), k
    )
    write_lines(top_users.repartition(1).sortWithinPartitions("place"), output)
    return counters.report()


def top_distinct_reputations(
    spark: SparkSession, tables: str, k: int = 10
) -> DataFrame:
    """Return the full user row for each of the top ``k`` distinct reputations, breaking ties by highest id."""
    users = read_table(spark, tables, "site_users")
    max_id_by_reputation = (
        users.filter("reputation >= 0")
        .groupBy("reputation")
        .agg(F.max("id").alias("id"))
    )
    top_users = top_k(max_id_by_reputation, [desc("reputation")], k).select(
        "place", "id"
    )
    return users.join(broadcast(top_users), "id").selectExpr("place", *USERS.columns)


def top_users_by_state(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by reputation in each US state."""
    users = read_table(spark, tables, "site_users").filter("reputation >= 0")
    users_with_state = users.withColumn(
        "state", prevent_inlining(extract_us_state("location"))
    ).filter(all_not_null("state"))
    ranked = top_k_per_group(users_with_state, ["state"], [desc("reputation"), "id"], k)
    return ranked.selectExpr(
        "state", "place", "id as user_id", "display_name", "reputation"
    )


def top_answerers_by_tag(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users per tag, ranked by the total score of their answers to questions with that tag."""
    posts = read_table(spark, tables, "site_posts")
    questions = posts.filter(col("post_type_id") == QUESTION).selectExpr(
        "id as parent_id", "tags"
    )
    answers = posts.filter(col("post_type_id") == ANSWER).selectExpr(
        "parent_id", "owner_user_id as user_id", "score"
    )
    totals = (
        salted_join(answers.filter(all_not_null("user_id")), questions, "parent_id")
        .withColumn("tag", explode(tag_names("tags")))
        .groupBy("tag", "user_id")
        .agg(
            count("*").alias("answer_count"),
            F.sum(zeroifnull("score")).alias("total_score"),
        )
    )
    users = read_table(spark, tables, "site_users").selectExpr(
        "id as user_id", "display_name", "reputation"
    )
    return (
        top_k_per_group(totals, ["tag"], [desc("total_score"), "user_id"], k)
        .join(users, "user_id", "left")
        .select(
            "tag",
            "place",
            "user_id",
            "display_name",
            "reputation",
            "answer_count",
            "total_score",
        )
    )
