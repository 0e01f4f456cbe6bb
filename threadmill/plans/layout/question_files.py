"""Regroup nested post files into question files. Both input and output may be paged or unpaged.

A post's pages are never reassembled first. Each post or comment is rendered as its own XML fragment, and an output
line is the ordered concatenation of its fragments. For paged output, each comment's page number is computed from
running totals over the thread's posts, so long threads and heavily commented posts are distributed across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    rtrim,
    struct,
    transform,
    when,
)

from threadmill.functions import all_not_null
from threadmill.functions.xml import element
from threadmill.operators.nesting import nest_children, collect_sorted_list
from threadmill.operators.numbering import running_totals
from threadmill.operators.skew import salted_join
from threadmill.runtime.counters import Counters
from threadmill.runtime.workspace import materialize
from threadmill.schemas import QUESTION
from threadmill.sources.nested import read_nested_posts
from threadmill.sources.pages import add_page_attributes, write_pages
from threadmill.sources.sinks import write_lines

_POST_PAGE_KEY = ["line_no", "part_no"]


@dataclass(frozen=True)
class PageLimit:
    """Limits a question page to at most ``size`` answers and ``size`` comments.

    If ``in_all`` is set, the limit is ``size`` records in total, including the question itself.
    """

    size: int
    in_all: bool = False

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a page must hold at least one item")

    def page(self, answer_count: Column, comment_count: Column) -> Column:
        """Return the 1-based page number for the given running counts of answers and comments in a thread."""

        def count_page_breaks(record_count: Column) -> Column:
            return call_function(
                "div", greatest(record_count - 1, lit(0)), lit(self.size)
            )

        if self.in_all:
            return 1 + count_page_breaks(1 + answer_count + comment_count)
        return 1 + count_page_breaks(answer_count) + count_page_breaks(comment_count)


def regroup_posts(
    spark: SparkSession,
    source: str,
    output: str,
    keep_comments: bool = True,
    order_by: str = "id",
    limit: PageLimit | None = None,
    counters: Counters | None = None,
) -> None:
    """Write each question in nested post files with its comments, followed by its answers and their comments.

    Questions are deduplicated to their latest record. All answer records are kept, sorted by ``order_by``. Without a
    ``limit``, each question is written as a single line.
    """
    columns = "id", "post_type_id", "parent_id", "attribute_text"
    posts = read_nested_posts(
        spark, source, *columns, *["child_texts"] * keep_comments, counters=counters
    )
    if not keep_comments:
        empty_comment_columns = {
            "child_texts": array().cast("array<string>"),
            "comments_total": lit(0),
            "part_count": lit(1),
        }
        posts = posts.filter("part_no = 1").withColumns(empty_comment_columns)
    is_answer = col("post_type_id") != QUESTION
    question_id = when(is_answer, col("parent_id")).when(~is_answer, col("id"))
    sort_key = struct(
        is_answer.alias("is_answer"), col(order_by).alias("order"), *_POST_PAGE_KEY
    )
    posts = posts.withColumns(
        {"question_id": question_id, "is_answer": is_answer, "place": sort_key}
    )
    posts = materialize(posts.filter(all_not_null("question_id")))
    if limit is None:
        write_lines(_render_unpaged_questions(posts), output)
    else:
        write_pages(_render_question_pages(posts, limit), output)


def _latest_questions(posts: DataFrame) -> DataFrame:
    return (
        posts.filter("not is_answer")
        .groupBy("question_id")
        .agg(F.max("line_no").alias("line_no"))
    )


def _xml_fragment(
    attributes: Column, comments: Column, is_first: Column, is_last: Column
) -> Column:
    """Render a slice of a post's comments. Answers get a start tag if ``is_first`` and an end tag if ``is_last``."""
    start_tag = concat(lit("<answers"), rtrim(attributes), lit(">"))
    comments_xml = array_join(comments, "")
    partial_xml = concat_ws(
        "", when(is_first, start_tag), comments_xml, when(is_last, lit("</answers>"))
    )
    answer_xml = when(
        is_first & is_last, element("answers", attributes, comments)
    ).otherwise(partial_xml)
    return when(col("is_answer"), answer_xml).otherwise(comments_xml)


def _render_unpaged_questions(posts: DataFrame) -> DataFrame:
    questions = posts.filter("not is_answer").join(
        _latest_questions(posts), ["question_id", "line_no"], "semi"
    )
    comments = transform("child_texts", lambda text: element("comments", text))
    fragment = _xml_fragment(
        col("attribute_text"),
        comments,
        F.expr("part_no = 1"),
        F.expr("part_no = part_count"),
    )
    parents = questions.filter("part_no = 1").select("question_id", "attribute_text")
    nested = nest_children(
        parents,
        questions.unionByName(posts.filter("is_answer")),
        "question_id",
        "pieces",
        fragment,
        "place",
    )
    return nested.select(
        element("question", "attribute_text", array_remove("pieces", "")).alias("line")
    )


def _render_question_pages(posts: DataFrame, limit: PageLimit) -> DataFrame:
    records = _number_thread_records(posts)
    answer_count = col("answers_so_far")
    comment_count = col("comments_so_far")
    comment_no = col("comment_no")
    page_no = limit.page(answer_count, comment_count)
    is_first = (comment_no == 0) | (
        limit.page(answer_count, comment_count - 1) < page_no
    )
    is_last = (comment_no == col("comments_total")) | (
        limit.page(answer_count, comment_count + 1) > page_no
    )
    continuation_attributes = concat_ws(
        "", _id_attribute("id"), format_string(' CommentsBefore="%d"', comment_no - 1)
    )
    attributes = when(comment_no == 0, col("record")).otherwise(continuation_attributes)
    comments = when(comment_no > 0, array(element("comments", "record"))).otherwise(
        array()
    )
    page_count = limit.page(col("thread_answers_total"), col("thread_comments_total"))
    pages = records.groupBy(
        "question_id", page_no.alias("part_no"), page_count.alias("part_count")
    ).agg(
        F.max(when(is_first & ~col("is_answer"), attributes)).alias("head"),
        collect_sorted_list(
            _xml_fragment(attributes, comments, is_first, is_last),
            answer_count + comment_count,
        ).alias("pieces"),
    )
    question_attributes = add_page_attributes(
        coalesce("head", _id_attribute("question_id"))
    )
    return pages.select(
        element("question", question_attributes, array_remove("pieces", "")).alias(
            "line"
        )
    )


def _number_thread_records(posts: DataFrame) -> DataFrame:
    """Return one row per post and comment, with its ``record``, ``comment_no`` and the thread's running totals."""
    count_exprs = {
        "thread_answers": "int(is_answer and part_no = 1)",
        "thread_comments": "size(child_texts)",
    }
    counts = posts.selectExpr(
        "question_id",
        "place",
        *(f"{expr} as {name}" for name, expr in count_exprs.items()),
    )
    thread_posts = salted_join(counts, _latest_questions(posts), "question_id")
    thread_posts = thread_posts.filter(
        "place.is_answer or place.line_no = line_no"
    ).drop("line_no")
    cumulative_counts = running_totals(
        thread_posts, ["question_id"], ["place"], list(count_exprs)
    )
    records = posts.join(cumulative_counts, ["question_id", "place"]).selectExpr(
        "*", "posexplode(array_prepend(child_texts, attribute_text)) as (step, record)"
    )
    return records.filter("step > 0 or part_no = 1").selectExpr(
        "question_id",
        "is_answer",
        "id",
        "record",
        "comments_before + step as comment_no",
        "comments_total",
        "thread_answers_before + thread_answers as answers_so_far",
        "thread_comments_before + step as comments_so_far",
        "thread_answers_total",
        "thread_comments_total",
    )


def _id_attribute(column: str) -> Column:
    return concat(lit(' Id="'), col(column).cast("string"), lit('"'))
