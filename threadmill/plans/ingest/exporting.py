"""Export tables as dumps or in formats for other tools, and generate synthetic dumps for load testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import new_scratch_path
from threadmill.schemas import COMMENTS, POSTS, get_entity
from threadmill.sources.dumps import Dump, read_entity
from threadmill.sources.lines import read_lines, read_words
from threadmill.sources.sinks import write_dump, write_table_as
from threadmill.sources.synthetic import synthetic_comments
from threadmill.sources.tables import read_table_repartitioned, read_table


def export_posts_xml(spark: SparkSession, tables: str) -> DataFrame:
    """Export the posts as a dump and return each written ``line`` with the columns parsed from it."""
    path = new_scratch_path(spark, "posts-export")
    write_dump(read_table_repartitioned(spark, tables, "site_posts"), POSTS, path)
    return Dump(read_lines(spark, path), POSTS, trim=False).records.selectExpr(
        *POSTS.columns, "line"
    )


@batch_job
def export_xml_job(spark: SparkSession, entity: str, table: str, output: str) -> Report:
    """Export a table of users, posts or comments as a dump with one XML element per line."""
    counters = Counters()
    entity_schema = get_entity(entity)
    write_dump(
        counters.watch_all(Dump.from_files(spark, table, entity_schema).records),
        entity_schema,
        output,
    )
    return counters.report()


def export_posts_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip the posts through CSV using the standard reader, preserving newlines, padding and empty strings."""
    path = new_scratch_path(spark, "posts-export")
    write_table_as(read_table_repartitioned(spark, tables, "site_posts"), path, "csv")
    return read_entity(spark, path, POSTS)


@batch_job
def export_table_job(
    spark: SparkSession, entity: str, source: str, output: str, file_format: str = "csv"
) -> Report:
    """Export users, posts or comments from any supported source as csv, tsv, json, orc or parquet.

    Dumps are deduplicated to the latest record per id. The output is valid input for any job that reads this entity.
    """
    counters = Counters()
    write_table_as(
        counters.watch_all(read_entity(spark, source, get_entity(entity))),
        output,
        file_format,
    )
    return counters.report()


def generate_comments(
    spark: SparkSession, tables: str, tasks: int = 4, seed: int = 0
) -> DataFrame:
    """Generate synthetic comments for load testing, scaled to the site: each task produces one per user."""
    user_count = read_table(spark, tables, "site_users").count()
    return synthetic_comments(
        read_table(spark, tables, "word_list"), tasks, user_count, seed
    )


@batch_job
def generate_comments_job(
    spark: SparkSession,
    tasks: int,
    records_per_task: int,
    words: str,
    output: str,
    seed: int = 0,
) -> Report:
    """Write a synthetic comment dump of any size, with text sampled from a word list."""
    comments_df = synthetic_comments(
        read_words(spark, words), tasks, records_per_task, seed
    )
    write_dump(
        comments_df,
        COMMENTS.only("id", "post_id", "score", "text", "creation_date", "user_id"),
        output,
    )
    return {"written": tasks * records_per_task}
