"""Nested tables stored as JSON or Parquet: threads, histories, and posts with their comments.

These tables have array-of-struct columns named ``answers``, ``comments`` or ``entries``. Flattening happens in the
scan stage, without a shuffle or a union, so it works the same way for batch and streaming reads.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    col,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from threadmill.operators.ranking import last_per_key
from threadmill.runtime.files import exists, read_metadata_file
from threadmill.runtime.workspace import materialize
from threadmill.schemas import ANSWER, COMMENTS, POSTS, QUESTION, Entity
from threadmill.sources.pages import PAGE_NUMBER_COLUMNS, validate_and_deduplicate_pages

SCHEMA_FILE = "_schema"

_NESTED_LIST_COLUMNS = ("answers", "comments", "entries")
_PARENT_KEY_COLUMNS = ("question_id", "post_id", "user_id", "id")


def read_saved_schema(spark: SparkSession, path: str) -> StructType | None:
    """Read the schema saved alongside the documents. Return None if there is none and it must be inferred."""
    schema_path = f"{path}/{SCHEMA_FILE}"
    return (
        StructType.fromJson(json.loads(read_metadata_file(spark, schema_path)))
        if exists(spark, schema_path)
        else None
    )


def get_nested_record_schemas(schema: StructType) -> dict[str, StructType]:
    """Map each nested record column to its element schema. The result is empty for a flat table."""
    array_fields = (
        field
        for field in schema
        if field.name in _NESTED_LIST_COLUMNS and isinstance(field.dataType, ArrayType)
    )
    element_types = {field.name: field.dataType.elementType for field in array_fields}
    return {
        name: data_type
        for name, data_type in element_types.items()
        if isinstance(data_type, StructType)
    }


def is_paged(df: DataFrame) -> bool:
    return {"part_no", "part_count"} <= set(df.columns) and bool(
        get_nested_record_schemas(df.schema)
    )


def select_page_numbers(pages_df: DataFrame) -> DataFrame:
    """Select each page's parent key (as ``id``), ``part_no`` and ``part_count``."""
    return pages_df.select(_get_parent_key(pages_df), *PAGE_NUMBER_COLUMNS[1:]).toDF(
        *PAGE_NUMBER_COLUMNS
    )


def _get_parent_key(pages_df: DataFrame) -> str:
    return next(
        (name for name in _PARENT_KEY_COLUMNS if name in pages_df.columns),
        pages_df.columns[0],
    )


def validate_document_pages(pages_df: DataFrame, expected_page_count: int) -> DataFrame:
    """Check that a scan has no missing pages and deduplicate it, keeping the last copy of each page in file order.

    Only page numbers are shuffled unless there are duplicates.
    """
    parent_key = _get_parent_key(pages_df)
    page_key = [parent_key, "part_no", "part_count"]
    page_numbers_df = select_page_numbers(pages_df).withColumn("line_no", lit(0))
    if (
        validate_and_deduplicate_pages(
            page_numbers_df, parent_key.removesuffix("_id"), expected_page_count
        ).count()
        == page_numbers_df.count()
    ):
        return pages_df
    file_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return materialize(
        last_per_key(
            pages_df.withColumn("_place", file_position), page_key, "_place"
        ).drop("_place")
    )


def flatten_nested_table(df: DataFrame, entity: Entity) -> DataFrame | None:
    """Flatten to one row per post or comment, with the available entity columns. Return None if the entity is absent."""
    nested_schemas = get_nested_record_schemas(df.schema)
    if "entries" in nested_schemas:
        entries_df = df.select("*", inline("entries"))
        is_comment = col("kind") == "comment"
        posts_df = _flatten_entry_posts(entries_df.filter(~is_comment))
        comments_df = entries_df.filter(is_comment)
    else:
        posts_df = (
            _flatten_thread_posts(df)
            if "answers" in nested_schemas
            else df.withColumnRenamed("post_id", "id")
        )
        comments_df = (
            _flatten_comments(posts_df)
            if get_nested_record_schemas(posts_df.schema)
            else None
        )
    entity_df = {POSTS.name: posts_df, COMMENTS.name: comments_df}.get(entity.name)
    return (
        None
        if entity_df is None
        else entity_df.select(
            *(name for name in entity.columns if name in entity_df.columns)
        )
    )


def _flatten_entry_posts(entries_df: DataFrame) -> DataFrame:
    posts_df = entries_df.withColumnsRenamed(
        {"user_id": "owner_user_id", "text": "body"}
    )
    if "question_id" not in posts_df.columns:
        return posts_df
    is_question = col("kind") == "question"
    return posts_df.withColumns(
        {
            "post_type_id": when(is_question, QUESTION).otherwise(ANSWER),
            "parent_id": when(~is_question, col("question_id")),
            "title": when(is_question, col("title")),
        }
    )


def _flatten_thread_posts(threads_df: DataFrame) -> DataFrame:
    """Explode threads into one row per post, prepending a null to the answers as a placeholder for the question."""

    def get_post_columns(schema: StructType, prefix: str) -> dict[str, Column]:
        selected_names = {*POSTS.columns, *get_nested_record_schemas(schema)} - {
            "answers"
        }
        return {
            name: col(prefix + name) for name in schema.names if name in selected_names
        }

    question_columns = {
        "id": col("question_id"),
        "post_type_id": lit(QUESTION),
    } | get_post_columns(threads_df.schema, "")
    answer_columns = {"parent_id": col("question_id"), "post_type_id": lit(ANSWER)}
    answer_columns |= get_post_columns(
        get_nested_record_schemas(threads_df.schema)["answers"], "_answer."
    )
    posts_df = threads_df.withColumn("_answer", explode(array_prepend("answers", None)))
    is_question = isnull("_answer")
    post_columns = {
        name: when(is_question, question_columns.get(name)).otherwise(
            answer_columns.get(name)
        )
        for name in question_columns | answer_columns
    }
    return posts_df.select(*(expr.alias(name) for name, expr in post_columns.items()))


def _flatten_comments(posts_df: DataFrame) -> DataFrame:
    return posts_df.select(col("id").alias("_post"), inline("comments")).withColumn(
        "post_id", col("_post")
    )
