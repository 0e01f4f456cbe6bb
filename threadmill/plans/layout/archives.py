"""Archive posts and comments as size-limited XML or JSON pages, and restore rows from those archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, lit, struct

from threadmill.plans import batch_job
from threadmill.plans.ingest.loading import explode_nested_comments
from threadmill.plans.layout.hierarchies import build_thread_pages, write_nested_posts
from threadmill.plans.layout.question_files import PageLimit, regroup_posts
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import publishing
from threadmill.runtime.workspace import discarding_intermediates, new_intermediate_path
from threadmill.schemas import COMMENTS, POSTS, QUESTION
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.lines import stable_splits
from threadmill.sources.nested import (
    flatten_children,
    read_nested_posts,
    read_nested_questions,
)
from threadmill.sources.sinks import write_documents, write_table
from threadmill.sources.tables import read_table

ARCHIVE_PAGE_SIZE = 10

_COMMON_COLUMNS = ("id", "score", "creation_date")
_PAGE_COLUMNS = ("part_no", "part_count")


def write_archive(
    posts: Dump, comments: Dump, archive_dir: str, page_size: int
) -> None:
    """Write ``post_pages``, then regroup them into ``question_pages`` of at most ``page_size`` records each."""
    spark = posts.lines.sparkSession
    page_limit = PageLimit(page_size, in_all=True)
    with discarding_intermediates(spark):
        write_nested_posts(posts, comments, f"{archive_dir}/post_pages", page_size)
    with discarding_intermediates(spark):
        regroup_posts(
            spark,
            f"{archive_dir}/post_pages",
            f"{archive_dir}/question_pages",
            limit=page_limit,
        )


def read_archived_records(
    spark: SparkSession, questions: str, counters: Counters | None = None
) -> DataFrame:
    """Flatten question files, paginated or not, into one row per question, answer and comment, labeled by ``kind``.

    ``comment_no`` numbers a post's comments from 1 and is 0 for the post itself. A post's owner maps to ``user_id`` and
    its body to ``text``. ``part_no`` is the page containing the record. A missing page raises an error.
    """
    columns = *_COMMON_COLUMNS, "owner_user_id", "title", "body", "children"
    elements_df = read_nested_questions(spark, questions, *columns, counters=counters)
    post_struct = struct(
        "is_start", "is_question", *_COMMON_COLUMNS, "owner_user_id", "title", "body"
    ).alias("post")
    comment_entity = COMMENTS.only(*_COMMON_COLUMNS, "user_id", "text")

    # Prepend a null child as a placeholder for the post, so a single pass yields both the post and its comments.
    elements_df = elements_df.withColumn(
        "children", array_prepend("children", lit(None))
    )
    parent_cols = (
        "question_id",
        col("id").alias("post_id"),
        post_struct,
        "comments_before",
        *_PAGE_COLUMNS,
    )
    records_df = flatten_children(elements_df, comment_entity, *parent_cols).selectExpr(
        "*", "child_no = comments_before + 1 as is_post"
    )
    return records_df.filter("post.is_start or not is_post").selectExpr(
        "question_id",
        "post_id",
        "if(is_post, 0, child_no - 1) as comment_no",
        "case when not is_post then 'comment' when post.is_question then 'question' else 'answer' end as kind",
        *(f"if(is_post, post.{name}, {name}) as {name}" for name in _COMMON_COLUMNS),
        "if(is_post, post.owner_user_id, user_id) as user_id",
        "if(is_post, post.title, null) as title",
        "if(is_post, post.body, text) as text",
        *_PAGE_COLUMNS,
    )


def restore_paged_archive(
    spark: SparkSession, tables: str, page_size: int = ARCHIVE_PAGE_SIZE
) -> DataFrame:
    """Archive the post and comment dumps as pages, then restore every thread using only the question pages."""
    dumps = [
        Dump.from_table(spark, tables, name) for name in ("post_dump", "comment_dump")
    ]
    archive_dir = new_intermediate_path(spark)
    with stable_splits(spark):
        write_archive(*dumps, archive_dir, page_size)
        return read_archived_records(spark, f"{archive_dir}/question_pages")


@batch_job
def restore_questions_job(spark: SparkSession, questions: str, output: str) -> Report:
    """Restore question files, paginated or not, into one table of questions, answers and comments."""
    counters = Counters()
    write_table(
        counters.watch_all(
            read_archived_records(spark, questions, counters), "restored"
        ),
        output,
    )
    return counters.report()


@batch_job
def restore_paged_archive_job(
    spark: SparkSession,
    posts: str,
    comments: str,
    output: str,
    page_size: int = ARCHIVE_PAGE_SIZE,
) -> Report:
    """Archive two dumps as post_pages and question_pages, then read question_pages into the ``restored`` table.

    The archive is published only after it has been read back in full.
    """
    counters = Counters()
    sources = (posts, POSTS), (comments, COMMENTS)
    dumps = [
        Dump.from_files(spark, *source, counters, numbered=True) for source in sources
    ]
    with publishing(spark, output) as staging_dir:
        write_archive(*dumps, staging_dir, page_size)
        restore_report = restore_questions_job(
            spark, f"{staging_dir}/question_pages", f"{staging_dir}/restored"
        )
    return counters.report() | restore_report


def stage_post_pages(spark: SparkSession, tables: str, page_size: int) -> str:
    """Write a site's post and comment dumps as paginated post files in a staging directory, and return its path."""
    dumps = [
        Dump.from_table(spark, tables, name) for name in ("post_dump", "comment_dump")
    ]
    staging_dir = new_intermediate_path(spark)
    with stable_splits(spark), discarding_intermediates(spark):
        write_nested_posts(*dumps, staging_dir, page_size)
    return staging_dir


def flatten_paged_comments(
    spark: SparkSession, tables: str, page_size: int = ARCHIVE_PAGE_SIZE
) -> DataFrame:
    """Write the dumps as paginated post files and read their comments back. ``child_no`` continues across pages."""
    staging_dir = stage_post_pages(spark, tables, page_size)
    with stable_splits(spark):
        return explode_nested_comments(
            read_nested_posts(spark, staging_dir, "id", "children"), places=()
        )


def flatten_thread_pages(
    spark: SparkSession, tables: str, page_size: int = ARCHIVE_PAGE_SIZE
) -> DataFrame:
    """Export the site's threads as JSON pages, then read every question, answer and comment back from the export.

    ``parent_id`` is the question id for an answer and the post id for a comment.
    """
    site_dfs = [
        read_table(spark, tables, name) for name in ("site_posts", "site_comments")
    ]
    staging_dir = new_intermediate_path(spark)
    with discarding_intermediates(spark):
        write_documents(build_thread_pages(*site_dfs, page_size), staging_dir)
    posts_df, comments_df = (
        read_entity(spark, staging_dir, entity) for entity in (POSTS, COMMENTS)
    )
    kind_sql = f"if(post_type_id = {QUESTION}, 'question', 'answer') as kind"
    posts_df = posts_df.selectExpr(
        kind_sql,
        "id",
        "parent_id",
        "owner_user_id as user_id",
        "score",
        "title",
        "body as text",
    )
    return posts_df.union(
        comments_df.selectExpr(
            "'comment'", "id", "post_id", "user_id", "score", "null", "text"
        )
    )


@batch_job
def flatten_documents_job(spark: SparkSession, documents: str, output: str) -> Report:
    """Flatten thread or history documents, paginated or not, into the posts and comments tables.

    Columns missing from the documents are null. A missing page or a malformed document fails the job.
    """
    with publishing(spark, output) as staging_dir:
        return {
            entity.name: write_table(
                read_entity(spark, documents, entity), f"{staging_dir}/{entity.name}"
            ).count()
            for entity in (POSTS, COMMENTS)
        }
