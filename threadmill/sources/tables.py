"""Schemas and readers for the site's Parquet tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from threadmill.functions import ColumnOrName, collection_literal
from threadmill.runtime.sizing import repartition_small_input
from threadmill.schemas import (
    COMMENTS,
    LINES_SCHEMA,
    POSTS,
    STORE_ENTRIES_SCHEMA,
    USERS,
)

SCHEMAS = {
    "site_users": USERS.ddl,
    "site_posts": POSTS.ddl,
    "site_comments": COMMENTS.ddl,
    "user_dump": LINES_SCHEMA,
    "post_dump": LINES_SCHEMA,
    "comment_dump": LINES_SCHEMA,
    "flagged_dump": LINES_SCHEMA,
    "nested_dump": LINES_SCHEMA,
    "old_bin_lines": "line_no bigint, folder string, line string",
    "store_entries": STORE_ENTRIES_SCHEMA,
    "hot_words": "word string",
    "word_list": "word string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_repartitioned(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame:
    """Read a table and repartition it if it is small, so that parsing or tokenizing uses all cores."""
    df = read_table(spark, tables_dir, name)
    return repartition_small_input(df, df.columns[0])


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small, possibly empty list of rows, without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(rows, f"array<struct<{schema}>>"))
    )


def deduplicate_comments(comments_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``id`` and the given columns, with one row per comment.

    Redelivered comments are exact duplicates, so projecting before deduplicating is safe and keeps the
    text out of the shuffle.
    """
    return comments_df.select("id", *columns).distinct()
