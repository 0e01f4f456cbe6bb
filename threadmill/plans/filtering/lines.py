"""Regex filtering and key extraction for raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.functions.text import escape_field
from threadmill.operators.filters import grep, add_text_key
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import new_scratch_path
from threadmill.sources.discovery import detect_table_entity
from threadmill.sources.dumps import classify_lines, count_line_kinds
from threadmill.sources.lines import read_keyed_lines, read_lines
from threadmill.sources.sinks import write_lines, write_tsv
from threadmill.sources.tables import read_table_repartitioned, read_table, table_path


def grep_dump_lines(
    spark: SparkSession, tables: str, pattern: str = "<row [^>]*?/>"
) -> DataFrame:
    """Return post dump lines that fully match ``pattern``. Lines are not parsed, so malformed ones can match."""
    return grep(read_table(spark, tables, "post_dump"), "line", pattern).select(
        "line_no", "line"
    )


@batch_job
def grep_dump_lines_job(
    spark: SparkSession, source: str, output: str, pattern: str
) -> Report:
    """Write the original lines whose trimmed text fully matches a regular expression."""
    counters = Counters()
    write_lines(
        counters.watch_all(grep(read_lines(spark, source), "line", pattern), "kept"),
        output,
    )
    return counters.report()


def key_by_attribute(classified_df: DataFrame, attribute: str) -> DataFrame:
    """Return records of any entity with a non-empty ``attribute``, adding its value as ``key_text``."""
    return add_text_key(classified_df, col("attributes")[attribute])


def key_lines_by_attribute(
    spark: SparkSession, tables: str, attribute: str = "UserId"
) -> DataFrame:
    """Return the comment dump lines keyed by the value of ``attribute``."""
    classified_df = classify_lines(
        read_table_repartitioned(spark, tables, "comment_dump")
    )
    return key_by_attribute(classified_df, attribute).select(
        "line_no", "key_text", "line"
    )


@batch_job
def key_lines_by_attribute_job(
    spark: SparkSession, dump: str, output: str, attribute: str
) -> Report:
    """Write each record as a tab-separated attribute value and raw line, the format ``read_keyed_lines`` expects."""
    counters = Counters()
    lines_df = read_lines(spark, dump, entity=detect_table_entity(spark, dump))
    classified_df = count_line_kinds(classify_lines(lines_df), "records", counters)
    write_tsv(
        key_by_attribute(classified_df, attribute).select(
            escape_field("key_text").alias("key"), "line"
        ),
        output,
    )
    return counters.report()


def round_trip_keyed_lines(
    spark: SparkSession, tables: str, attribute: str = "UserId"
) -> DataFrame:
    """Write the comment dump as keyed lines and read them back the way a keyed join reads its input."""
    path = new_scratch_path(spark, "keyed-lines")
    key_lines_by_attribute_job(
        spark, table_path(tables, "comment_dump"), path, attribute
    )
    return read_keyed_lines(spark, path)
