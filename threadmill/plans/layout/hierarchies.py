"""Convert flat records into nested documents.

Parents without children are kept, and orphaned children are dropped. Each child list is complete, ordered and stored
in a single row or line. For parents with too many children to fit, the jobs accept a ``page_size``: every parent is
then written as numbered pages, regardless of how many children it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from threadmill.functions import all_not_null
from threadmill.functions.xml import element, typed_columns_sql
from threadmill.operators.joins import lookup_join
from threadmill.operators.nesting import PAGE_COLUMNS, collect_lists, nest_children
from threadmill.operators.ranking import last_per_key
from threadmill.operators.skew import salted_join
from threadmill.plans import batch_job
from threadmill.plans.layout.question_files import PageLimit, regroup_posts
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import new_intermediate_path, materialize
from threadmill.schemas import COMMENTS, POSTS, QUESTION
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.lines import read_lines
from threadmill.sources.nested import parse_nested_records
from threadmill.sources.pages import (
    escape_page_attributes,
    add_page_attributes,
    write_pages,
)
from threadmill.sources.sinks import write_documents, write_lines
from threadmill.sources.tables import read_table_repartitioned, read_table

HISTORY_PAGE_SIZE = 100
THREAD_PAGE_SIZE = 100

_COMMENT_ENTITY = COMMENTS.only("id", "score", "text", "creation_date", "user_id")
_QUESTION_COLUMNS = ["title", "body", "score", "owner_user_id"]
_ANSWER_COLUMNS = ["id", "post_type_id", "score", "owner_user_id", "body"]


def _latest_records(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    keyed = records.selectExpr(f"id as {key}", "line_no", *columns).filter(
        all_not_null(key)
    )
    return last_per_key(keyed, [key], "line_no").drop("line_no")


def posts_with_comments(
    posts: DataFrame,
    comments: DataFrame,
    columns: list[str],
    comment_expr: Column,
    page_size: int | None = None,
) -> DataFrame:
    """Return ``columns`` of each post's latest record, with one ``comment_expr`` per comment record in input order."""
    parents = _latest_records(posts, "post_id", columns)
    return nest_children(
        parents,
        comments,
        "post_id",
        "comments",
        comment_expr,
        "line_no",
        page_size=page_size,
    )


def write_nested_posts(
    posts: Dump, comments: Dump, output: str, page_size: int | None = None
) -> None:
    comment_xml = element("comments", "attribute_text")
    nested = posts_with_comments(
        posts.records, comments.records, ["attribute_text"], comment_xml, page_size
    )
    attributes = escape_page_attributes("attribute_text")
    if page_size is None:
        write_lines(
            nested.select(element("post", attributes, "comments").alias("line")), output
        )
    else:
        write_pages(
            nested.select(
                element("post", add_page_attributes(attributes), "comments").alias(
                    "line"
                )
            ),
            output,
        )


def nest_post_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Return each post in the dumps with an array of its comments."""
    posts, comments = (
        Dump.from_table(spark, tables, name).records
        for name in ("post_dump", "comment_dump")
    )
    columns = ["post_type_id", "parent_id", "title", "body"]
    return posts_with_comments(
        posts, comments, columns, struct(*_COMMENT_ENTITY.columns)
    )


@batch_job
def nest_post_comments_job(
    spark: SparkSession,
    posts: str,
    comments: str,
    output: str,
    page_size: int | None = None,
) -> Report:
    """Write one ``post`` element per line, with a ``comments`` child per comment, preserving all attributes."""
    counters = Counters()
    write_nested_posts(
        Dump.from_files(spark, posts, POSTS, counters, numbered=True),
        Dump.from_files(spark, comments, COMMENTS, counters, numbered=True),
        output,
        page_size,
    )
    return counters.report()


def questions_with_answers(
    posts: DataFrame, columns: list[str], answer_expr: Column, order_by: str = "line_no"
) -> DataFrame:
    """Return ``columns`` of each question's latest record, with one ``answer_expr`` per non-question child record."""
    posts = materialize(
        posts.select("line_no", "id", "post_type_id", "parent_id", *columns)
    )
    questions = _latest_records(
        posts.filter(col("post_type_id") == QUESTION), "question_id", columns
    )
    answers = posts.filter(col("post_type_id") != QUESTION).withColumnRenamed(
        "parent_id", "question_id"
    )
    return nest_children(
        questions, answers, "question_id", "answers", answer_expr, order_by
    )


def nest_question_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each archived question with an array of its answers."""
    posts = parse_nested_records(read_table_repartitioned(spark, tables, "nested_dump"))
    return questions_with_answers(posts, _QUESTION_COLUMNS, struct(*_ANSWER_COLUMNS))


@batch_job
def nest_question_answers_job(
    spark: SparkSession,
    posts: str,
    output: str,
    keep_comments: bool = False,
    page_size: int | None = None,
) -> Report:
    """Regroup paged or unpaged post files into one ``question`` element per line, with an ``answers`` child per answer.

    All attributes are preserved. The posts' comments are dropped unless ``keep_comments`` is set. A page holds at most
    ``page_size`` answers and ``page_size`` comments.
    """
    counters = Counters()
    limit = None if page_size is None else PageLimit(page_size)
    regroup_posts(spark, posts, output, keep_comments, "line_no", limit, counters)
    return counters.report()


def nest_dumps_to_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Nest the flat dumps into questions with their comments, their answers ordered by id, and the answers' comments.

    The data is staged as intermediate nested post files.
    """
    staging_path = new_intermediate_path(spark)
    write_nested_posts(
        *(
            Dump.from_table(spark, tables, name)
            for name in ("post_dump", "comment_dump")
        ),
        staging_path,
    )
    comments = expr(
        f"transform(children, child -> struct({', '.join(typed_columns_sql('child', _COMMENT_ENTITY))}))"
    )
    posts = parse_nested_records(read_lines(spark, staging_path)).withColumn(
        "comments", comments
    )
    return questions_with_answers(
        posts,
        [*_QUESTION_COLUMNS, "comments"],
        struct(*_ANSWER_COLUMNS, "comments"),
        "id",
    )


@batch_job
def nest_dumps_to_questions_job(
    spark: SparkSession,
    posts: str,
    comments: str,
    output: str,
    page_size: int | None = None,
) -> Report:
    """Convert flat dumps into one ``question`` element per line, with its comments, its answers and their comments.

    A page holds at most ``page_size`` answers and ``page_size`` comments. The intermediate post files are also paged.
    """
    staging_path = new_intermediate_path(spark)
    limit = None if page_size is None else PageLimit(page_size)
    report = nest_post_comments_job(spark, posts, comments, staging_path, page_size)
    regroup_posts(spark, staging_path, output, limit=limit)
    return report


def _select_thread_posts(posts: DataFrame) -> DataFrame:
    """Select questions and the non-question posts whose parent is a question, adding the thread's ``question_id``."""
    is_question = col("post_type_id") == QUESTION
    question_id = (
        when(is_question, col("id"))
        .when(~is_question, col("parent_id"))
        .alias("question_id")
    )
    post_columns = ("id", "owner_user_id", "score", "title", "body")
    posts = posts.select(
        question_id,
        col("id").alias("post_id"),
        is_question.alias("is_question"),
        *post_columns,
    )
    questions = posts.filter("is_question").select("question_id")
    return salted_join(
        posts.filter(all_not_null("question_id")), questions, "question_id", "semi"
    )


def threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each question with its comments, its answers and their comments, with every array sorted by id."""
    comment = struct("id", "user_id", "text")
    answer = struct("id", "owner_user_id", "score", "body", "comments")
    nested_posts = materialize(
        nest_children(
            _select_thread_posts(posts),
            comments,
            "post_id",
            "comments",
            comment,
            "id",
            distinct=True,
        )
    )
    questions = nested_posts.filter("is_question").select(
        "question_id", "title", "body", "comments"
    )
    return nest_children(
        questions,
        nested_posts.filter("not is_question"),
        "question_id",
        "answers",
        answer,
        "id",
    )


def build_thread_pages(
    posts: DataFrame, comments: DataFrame, page_size: int = THREAD_PAGE_SIZE
) -> DataFrame:
    """Split threads into pages of ``entries``, repeating the question's ``title`` on each page.

    The question comes first, then its answers ordered by id. Each post is followed by its comments, ordered by id.
    Redelivered comments are deduplicated.
    """
    posts = materialize(_select_thread_posts(posts))
    thread_lookup = posts.select("post_id", "question_id", "is_question")
    thread_comments = lookup_join(
        comments.select("id", "post_id", "user_id", "score", "text"),
        thread_lookup,
        "post_id",
    )
    entries = (
        posts.withColumnsRenamed({"owner_user_id": "user_id", "body": "text"})
        .withColumn("kind", expr("if(is_question, 'question', 'answer')"))
        .unionByName(
            thread_comments.withColumn("kind", lit("comment")), allowMissingColumns=True
        )
    )
    entry = struct("kind", "id", "post_id", "user_id", "score", "text")
    sort_key = expr("struct(not is_question, post_id, kind = 'comment', id)")
    questions = posts.filter("is_question").select("question_id", "title")
    pages = nest_children(
        questions,
        entries,
        "question_id",
        "entries",
        entry,
        sort_key,
        distinct=True,
        page_size=page_size,
    )
    return pages.select("question_id", *PAGE_COLUMNS, "title", "entries")


def question_thread_pages(
    spark: SparkSession, tables: str, page_size: int = THREAD_PAGE_SIZE
) -> DataFrame:
    """Return the site's threads as numbered pages in reading order. :func:`question_threads_job` writes them."""
    return build_thread_pages(
        read_table(spark, tables, "site_posts"),
        read_table(spark, tables, "site_comments"),
        page_size,
    )


def question_threads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the site's unpaged threads, one row per question."""
    return threads(
        read_table(spark, tables, "site_posts"),
        read_table(spark, tables, "site_comments"),
    )


@batch_job
def question_threads_job(
    spark: SparkSession,
    posts: str,
    comments: str,
    output: str,
    page_size: int | None = None,
) -> Report:
    """Build threads from a post table and a comment table, and write one JSON line per thread or page."""
    counters = Counters()
    inputs = (read_entity(spark, posts, POSTS), read_entity(spark, comments, COMMENTS))
    nested = (
        threads(*inputs)
        if page_size is None
        else build_thread_pages(*inputs, page_size)
    )
    write_documents(counters.watch_all(nested), output)
    return counters.report()


def build_history_pages(
    posts: DataFrame, comments: DataFrame, page_size: int = HISTORY_PAGE_SIZE
) -> DataFrame:
    """Collect each user's posts and comments into pages of ``entries``.

    Entries are sorted by creation date (nulls last), then posts before comments, then by id. Redelivered comments
    are deduplicated. User ids are not checked against the users table.
    """
    common_columns = ("id", "creation_date", "score")
    post_entries = posts.selectExpr(
        "owner_user_id as user_id",
        "'post' as kind",
        "id as post_id",
        "body as text",
        *common_columns,
    )
    entries = post_entries.union(
        comments.selectExpr("user_id", "'comment'", "post_id", "text", *common_columns)
    )
    entry = struct("kind", "id", "post_id", "creation_date", "score", "text")
    sort_key = expr(
        "struct(creation_date is null, creation_date, kind = 'comment', id)"
    )
    return collect_lists(
        entries,
        "user_id",
        "entries",
        entry,
        sort_key,
        distinct=True,
        page_size=page_size,
    )


def user_history_pages(
    spark: SparkSession, tables: str, page_size: int = HISTORY_PAGE_SIZE
) -> DataFrame:
    """Return each user's posts and comments in chronological order, paged so that no history is truncated."""
    return build_history_pages(
        read_table(spark, tables, "site_posts"),
        read_table(spark, tables, "site_comments"),
        page_size,
    )


@batch_job
def user_history_pages_job(
    spark: SparkSession,
    posts: str,
    comments: str,
    output: str,
    page_size: int = HISTORY_PAGE_SIZE,
) -> Report:
    """Write every user's history from a post table and a comment table, one JSON document per page."""
    counters = Counters()
    pages = build_history_pages(
        read_entity(spark, posts, POSTS),
        read_entity(spark, comments, COMMENTS),
        page_size,
    )
    write_documents(counters.watch_all(pages), output)
    return counters.report()
