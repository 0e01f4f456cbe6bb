"""Flatten nested post files as a stream, where a post's pages may arrive in any batch and in any order.

A comment's number depends on all earlier pages of its post, so a post is emitted only once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, size, when

from threadmill.operators.numbering import running_totals
from threadmill.plans.ingest.loading import explode_nested_comments
from threadmill.plans.layout.archives import ARCHIVE_PAGE_SIZE, stage_post_pages
from threadmill.runtime.counters import Report
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import MALFORMED, RECORD
from threadmill.sources.nested import (
    PAGE_ATTRIBUTE_PATTERN,
    classify_nested,
    with_page_numbers,
)
from threadmill.sources.page_buffer import get_page_buffer
from threadmill.sources.pages import PAGE_NUMBER_COLUMNS, is_page
from threadmill.sources.tables import table_path
from threadmill.streaming.streams import (
    append_batches,
    observe_counts,
    deduplicate_stream,
    read_line_stream,
    read_appended,
)

_COMMENT_FIELDS = COMMENTS.only(
    "score", "text", "creation_date", "user_id", "user_display_name"
)
_FLATTENED_SCHEMA = (
    f"child_no bigint, post_id bigint, comment_id bigint, {_COMMENT_FIELDS.ddl}"
)


def _parse_post_stream(lines: DataFrame) -> DataFrame:
    """Parse lines into unpaged posts and deduplicated pages, keeping the first delivery of each page.

    Only lines that match the page attribute pattern are tracked in the deduplication state.
    """

    def parse_lines(df: DataFrame) -> DataFrame:
        return with_page_numbers(classify_nested(df)).select(
            "kind", *PAGE_NUMBER_COLUMNS, "children"
        )

    has_page_attr = col("line").rlike(PAGE_ATTRIBUTE_PATTERN)
    is_record = col("kind") == RECORD
    dedup_key = when(
        is_record & is_page(), format_string("%d/%d/%d", *PAGE_NUMBER_COLUMNS)
    ).otherwise(expr("uuid()"))
    deduped_df = deduplicate_stream(
        parse_lines(lines.filter(has_page_attr)).withColumn("page", dedup_key), "page"
    ).drop("page")
    counters = {"posts_read": is_record, "posts_malformed": col("kind") == MALFORMED}
    return (
        observe_counts(
            deduped_df.union(parse_lines(lines.filter(~has_page_attr))), counters
        )
        .filter(is_record)
        .drop("kind")
    )


def stream_flatten_nested_comments_job(
    spark: SparkSession, posts: str, output: str, every: str | None = None
) -> Report:
    """Stream unpaged or paged post files and append each post's comments to a table once the post is complete.

    A duplicate unpaged line is treated as a separate post, while duplicate pages keep only the first delivery.
    ``pages_waiting`` counts the pages still buffered; run audit-pages on the output folder to list the missing pages.
    """

    def flatten_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df = materialize(batch_df.withColumn("comments", size("children")))
        ready_pages_df = materialize(
            get_page_buffer(batch_df.sparkSession, output).exchange(
                incoming_df.filter(is_page()), batch_id
            )
        )
        page_offsets_df = running_totals(
            ready_pages_df, ["element"], ["part_no"], ["comments"]
        )
        unpaged_df = incoming_df.filter(~is_page()).selectExpr(
            "id", "children", "0L as comments_before"
        )
        return explode_nested_comments(
            unpaged_df.union(page_offsets_df.select(*unpaged_df.columns)), places=()
        )

    report = append_batches(
        _parse_post_stream(read_line_stream(spark, posts)), flatten_batch, output, every
    )
    return report | {"pages_waiting": get_page_buffer(spark, output).waiting().count()}


def flattened_comments(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, _FLATTENED_SCHEMA)


def stream_flatten_nested_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all archived posts and return their flattened comments."""
    return _run_flatten_stream(spark, table_path(tables, "nested_dump"))


def stream_flatten_paged_comments(
    spark: SparkSession, tables: str, page_size: int = ARCHIVE_PAGE_SIZE
) -> DataFrame:
    """Write the dumps as paged post files, stream them, and return their flattened comments.

    ``child_no`` numbering continues across the pages of a post.
    """
    return _run_flatten_stream(spark, stage_post_pages(spark, tables, page_size))


def _run_flatten_stream(spark: SparkSession, posts: str) -> DataFrame:
    output_path = new_scratch_path(spark, "flattened-comments")
    stream_flatten_nested_comments_job(spark, posts, output_path)
    return flattened_comments(spark, output_path)
