"""Extract a self-contained export for a set of tags from the raw dumps.

Records are selected using only their ids and foreign keys. The raw lines are then looked up by line number without
being reparsed, and are not shuffled unless the export is too large to broadcast its line numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_overlap, col, explode, lit

from threadmill.functions import collection_literal, all_not_null
from threadmill.functions.text import tag_names
from threadmill.operators.aggregates import distinct_values
from threadmill.operators.joins import lookup_join
from threadmill.operators.ranking import last_per_key
from threadmill.operators.skew import NO_HOT_KEYS
from threadmill.plans import batch_job
from threadmill.plans.layout.folders import BIN_TAGS
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import publishing
from threadmill.runtime.workspace import materialize
from threadmill.schemas import COMMENTS, POSTS, QUESTION, USERS
from threadmill.sources.dumps import Dump
from threadmill.sources.sinks import write_lines


def select_lines_by_tags(
    users: Dump, posts: Dump, comments: Dump, tags: Sequence[str]
) -> list[DataFrame]:
    """Return, for each dump, the ``id``, ``line_no`` and ``line`` of the records related to any of the tags.

    This covers questions with a matching tag (case-insensitive), their non-question child posts, comments on all of
    those posts, and the users who wrote or last edited any of them. Only the latest record per id is considered.
    """
    if not tags:
        raise ValueError("name at least one tag")
    is_tagged = arrays_overlap(
        tag_names("tags"),
        collection_literal([tag.lower() for tag in tags], "array<string>"),
    )
    authors = array("owner_user_id", "last_editor_user_id").alias("authors")
    all_posts_df = _latest_records(
        posts, "post_type_id", "parent_id", authors, is_tagged.alias("is_tagged")
    )
    questions_df = all_posts_df.filter(f"post_type_id = {QUESTION} and is_tagged")
    answers_df = _filter_by_foreign_key(
        all_posts_df.filter(f"post_type_id <> {QUESTION}"), "parent_id", questions_df
    )
    selected_posts_df = materialize(questions_df.unionByName(answers_df))
    selected_comments_df = materialize(
        _filter_by_foreign_key(
            _latest_records(comments, "post_id", "user_id"),
            "post_id",
            selected_posts_df,
        )
    )
    author_ids_df = selected_posts_df.select(explode("authors").alias("id")).union(
        selected_comments_df.select("user_id")
    )
    selected_users_df = _filter_by_foreign_key(
        _latest_records(users), "id", distinct_values(author_ids_df, "id")
    )
    return [
        _lookup_raw_lines(users, selected_users_df),
        _lookup_raw_lines(posts, selected_posts_df),
        _lookup_raw_lines(comments, selected_comments_df),
    ]


def _lookup_raw_lines(dump: Dump, records_df: DataFrame) -> DataFrame:
    lines_df = dump.lines.select("line_no", "line")
    keys_df = records_df.select("id", "line_no")
    return lookup_join(lines_df, keys_df, "line_no", find_hot_keys=lambda: NO_HOT_KEYS)


def _latest_records(dump: Dump, *columns: Column | str) -> DataFrame:
    records_df = dump.records.select("id", "line_no", *columns).filter(
        all_not_null("id")
    )
    return materialize(last_per_key(records_df, ["id"], "line_no"))


def _filter_by_foreign_key(
    records_df: DataFrame, foreign_key: str, target_df: DataFrame
) -> DataFrame:
    return lookup_join(
        records_df, target_df.select(col("id").alias(foreign_key)), foreign_key
    )


def extract_tag_export(
    spark: SparkSession, tables: str, tags: Sequence[str] = BIN_TAGS
) -> DataFrame:
    """Return the user, post and comment dump lines that make up the export for the given tags."""
    dump_names = ("user_dump", "post_dump", "comment_dump")
    selected_dfs = select_lines_by_tags(
        *(Dump.from_table(spark, tables, name) for name in dump_names), tags
    )
    labeled_dfs = (
        lines_df.select(lit(name).alias("dump_name"), "id", "line_no", "line")
        for name, lines_df in zip(dump_names, selected_dfs)
    )
    return reduce(DataFrame.union, labeled_dfs)


@batch_job
def extract_tag_export_job(
    spark: SparkSession,
    users: str,
    posts: str,
    comments: str,
    output: str,
    tags: Sequence[str] = BIN_TAGS,
) -> Report:
    """Write user, post and comment dumps filtered to the threads with the given tags and their authors."""
    counters = Counters()
    entities = (USERS, POSTS, COMMENTS)
    sources = zip((users, posts, comments), entities)
    selected_dfs = select_lines_by_tags(
        *(
            Dump.from_files(spark, *source, counters, numbered=True)
            for source in sources
        ),
        tags,
    )
    with publishing(spark, output) as staging_path:
        for entity, lines_df in zip(entities, selected_dfs):
            write_lines(
                counters.watch_all(lines_df, f"{entity.name}_written"),
                f"{staging_path}/{entity.name}",
            )
    return counters.report()
