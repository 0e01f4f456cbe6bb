"""Enrich comments with their author, post and question, optionally right after loading the dumps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from threadmill.operators.joins import lookup_join
from threadmill.operators.skew import HotKeys
from threadmill.plans import batch_job
from threadmill.plans.ingest.site_export import load_site_export_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import publishing
from threadmill.runtime.workspace import new_intermediate_path
from threadmill.schemas import ANSWER, COMMENTS, POSTS, QUESTION, USERS
from threadmill.sources.dumps import read_entity
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import table_path


def enriched_comments(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Enrich each comment with its author's name and reputation, post type, and question id, title and tags.

    Comments with no matching user are kept with a null ``user_id``. ``question_id`` is a question's own id, an answer's
    parent id, and null for other post types. Comments are shuffled only if a lookup table is too large to broadcast.
    """
    post_type = col("post_type_id")
    question_id = when(post_type == QUESTION, col("id")).when(
        post_type == ANSWER, col("parent_id")
    )
    post_lookup_df = posts.select(
        col("id").alias("post_id"), post_type, question_id.alias("question_id")
    )
    questions_df = posts.filter(post_type == QUESTION).selectExpr(
        "id as question_id", "title", "tags"
    )
    lookups_by_key = {
        "user_id": users.selectExpr(
            "id as user_id", "id as author_id", "display_name", "reputation"
        ),
        "post_id": lookup_join(post_lookup_df, questions_df, "question_id", "left"),
    }
    enriched_df = comments
    for join_key, lookup_df in lookups_by_key.items():
        enriched_df = lookup_join(
            enriched_df,
            lookup_df,
            join_key,
            "left",
            partial(HotKeys.of, comments, join_key),
        )
    comment_cols = "id as comment_id", "post_id", "score", "text", "creation_date"
    author_cols = "author_id as user_id", "display_name", "reputation"
    return enriched_df.selectExpr(
        *comment_cols, *author_cols, "post_type_id", "question_id", "title", "tags"
    )


def _build_enriched_comments(spark: SparkSession, *paths: str) -> DataFrame:
    return enriched_comments(
        *(
            read_entity(spark, *source)
            for source in zip(paths, (USERS, POSTS, COMMENTS))
        )
    )


def load_and_enrich_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Load the three dumps into consistent tables, then read those tables back to enrich the comments."""
    staging_dir = new_intermediate_path(spark)
    dump_names = ("user_dump", "post_dump", "comment_dump")
    load_site_export_job(
        spark, *(table_path(tables, name) for name in dump_names), staging_dir
    )
    return _build_enriched_comments(spark, staging_dir, staging_dir, staging_dir)


@batch_job
def enrich_comments_job(
    spark: SparkSession, users: str, posts: str, comments: str, output: str
) -> Report:
    """Write a table of comments enriched with their author, post and question."""
    counters = Counters()
    write_table(
        counters.watch_all(
            _build_enriched_comments(spark, users, posts, comments), "enriched"
        ),
        output,
    )
    return counters.report()


@batch_job
def load_and_enrich_comments_job(
    spark: SparkSession, users: str, posts: str, comments: str, output: str
) -> Report:
    """Run load-site-export and add the enriched_comments table to its output.

    If either stage fails, nothing is published.
    """
    with publishing(spark, output) as staging_dir:
        load_report = load_site_export_job(spark, users, posts, comments, staging_dir)
        return load_report | enrich_comments_job(
            spark,
            staging_dir,
            staging_dir,
            staging_dir,
            f"{staging_dir}/enriched_comments",
        )
