"""Load dumps into typed tables. Malformed lines never fail a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json, when

from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import exists, publishing, rename, staging
from threadmill.schemas import COMMENTS, TEXT, get_entity
from threadmill.sources.dumps import FRAMING, MALFORMED, RECORD, Dump
from threadmill.sources.nested import (
    flatten_children,
    parse_nested_records,
    read_nested_posts,
)
from threadmill.sources.sinks import write_table
from threadmill.sources.tables import read_table_repartitioned


def to_typed_rows(dump: Dump) -> DataFrame:
    """Return ``line_no`` and all entity columns for every record, including duplicates."""
    return dump.records.selectExpr("line_no", *dump.entity.columns)


def ingest_user_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed rows of the user dump, as loaded by :func:`ingest_dump_job`."""
    return to_typed_rows(Dump.from_table(spark, tables, "user_dump"))


def ingest_post_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed rows of the post dump, as loaded by :func:`ingest_dump_job`."""
    return to_typed_rows(Dump.from_table(spark, tables, "post_dump"))


def ingest_comment_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed rows of the comment dump, as loaded by :func:`ingest_dump_job`."""
    return to_typed_rows(Dump.from_table(spark, tables, "comment_dump"))


@batch_job
def ingest_dump_job(spark: SparkSession, entity: str, dump: str, output: str) -> Report:
    """Load a dump of users, posts or comments into a typed table.

    The table is written to ``output/rows``. Malformed lines are written to ``output/quarantine`` with their file
    name and line number. Both outputs come from a single parsing pass.
    """
    counters = Counters()
    source = Dump.from_files(spark, dump, get_entity(entity), counters, numbered=True)
    schema = to_typed_rows(source).schema
    is_malformed = col("kind") == MALFORMED
    # Malformed lines have no parsed values, so reuse a text column to stage them as JSON in their own partition.
    payload_column = next(
        column for column, data_type in source.entity.types.items() if data_type == TEXT
    )
    payload = when(is_malformed, to_json(struct(*source.raw.columns))).otherwise(
        col(payload_column)
    )
    lines_df = source.parsed.filter(col("kind") != FRAMING).withColumn(
        payload_column, payload
    )
    with publishing(spark, output) as staging_path, staging(
        spark, staging_path
    ) as partitioned_path:
        lines_df.select(*schema.names, "kind").write.partitionBy("kind").parquet(
            partitioned_path
        )
        staged_df = spark.read.schema(f"{schema.toDDL()}, kind string").parquet(
            partitioned_path
        )
        malformed_df = staged_df.filter(is_malformed).select(
            from_json(payload_column, source.raw.schema).alias("evidence")
        )
        malformed_df.select("evidence.*").write.parquet(f"{staging_path}/quarantine")
        if exists(spark, f"{partitioned_path}/kind={RECORD}"):
            rename(spark, f"{partitioned_path}/kind={RECORD}", f"{staging_path}/rows")
        else:
            staged_df.limit(0).drop("kind").write.parquet(f"{staging_path}/rows")
    return counters.report()


def explode_nested_comments(
    posts: DataFrame, places: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Explode nested posts into one row per comment, with the parent post id and the position columns in ``places``."""
    children_df = flatten_children(
        posts, COMMENTS, *places, col("id").alias("enclosing_id")
    )
    comment_columns = ("score", "text", "creation_date", "user_id", "user_display_name")
    return children_df.selectExpr(
        *places,
        "child_no",
        "enclosing_id as post_id",
        "id as comment_id",
        *comment_columns,
    )


def flatten_nested_comments(spark: SparkSession, tables: str) -> DataFrame:
    """Return the comments of the archived posts as a flat table."""
    return explode_nested_comments(
        parse_nested_records(read_table_repartitioned(spark, tables, "nested_dump"))
    )


@batch_job
def flatten_nested_comments_job(spark: SparkSession, posts: str, output: str) -> Report:
    """Flatten paged or unpaged nested post files into a comments table. The job fails if a page is missing."""
    counters = Counters()
    write_table(
        explode_nested_comments(
            read_nested_posts(spark, posts, "id", "children", counters=counters)
        ),
        output,
    )
    return counters.report()
